SELECT f.code_insee, f.code_insee_ancienne_commune, f.nom_ancienne_commune, count(fl.id) AS addresses
FROM former_communes f LEFT JOIN flat fl ON fl.code_insee = f.code_insee AND fl.code_insee_ancienne_commune = f.code_insee_ancienne_commune
GROUP BY ALL
