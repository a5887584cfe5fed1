SELECT 'commune' AS level, code_insee, NULL::VARCHAR AS type_voie, count(*) AS address_count FROM flat GROUP BY code_insee
UNION ALL SELECT 'type', NULL, type_voie, count(*) FROM flat GROUP BY type_voie
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM flat
