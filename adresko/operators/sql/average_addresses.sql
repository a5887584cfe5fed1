, pairs AS (SELECT code_insee, type_voie, count(*) AS n FROM flat GROUP BY ALL)
SELECT 'commune' AS per, NULL::VARCHAR AS type_voie, count(*) AS groups, avg(n) AS mean_addresses FROM (SELECT code_insee, sum(n) AS n FROM pairs GROUP BY code_insee)
UNION ALL SELECT 'type', NULL, count(*), avg(n) FROM (SELECT type_voie, sum(n) AS n FROM pairs GROUP BY type_voie)
UNION ALL SELECT 'pair', NULL, count(*), avg(n) FROM pairs
UNION ALL SELECT 'commune_by_type', type_voie, count(*), avg(n) FROM pairs GROUP BY type_voie
