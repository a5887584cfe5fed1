SELECT CAST(row_number() OVER (ORDER BY address_count DESC, code_insee) AS INTEGER) AS rank, code_insee, nom_commune, address_count
FROM (SELECT code_insee, max(nom_commune) AS nom_commune, count(*) AS address_count FROM flat GROUP BY code_insee)
ORDER BY address_count DESC, code_insee LIMIT 10
