SELECT code_insee, max(nom_commune) AS nom_commune, type_voie, count(*) AS address_count FROM flat GROUP BY code_insee, type_voie
