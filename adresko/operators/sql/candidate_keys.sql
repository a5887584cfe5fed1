SELECT candidate, null_rows, distinct_values, CAST(repeated_rows AS BIGINT) AS repeated_rows, null_rows = 0 AND repeated_rows = 0 AS is_key FROM (
SELECT 'id' AS candidate,
  (SELECT count(*) FROM staged WHERE id IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT DISTINCT id FROM staged WHERE NOT (id IS NULL))) AS distinct_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged WHERE NOT (id IS NULL) GROUP BY id) WHERE n > 1) AS repeated_rows
UNION ALL SELECT 'id_fantoir,numero,rep' AS candidate,
  (SELECT count(*) FROM staged WHERE id_fantoir IS NULL OR numero IS NULL OR rep IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT DISTINCT id_fantoir, numero, rep FROM staged WHERE NOT (id_fantoir IS NULL OR numero IS NULL OR rep IS NULL))) AS distinct_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged WHERE NOT (id_fantoir IS NULL OR numero IS NULL OR rep IS NULL) GROUP BY id_fantoir, numero, rep) WHERE n > 1) AS repeated_rows
UNION ALL SELECT 'code_insee,nom_voie,numero,rep' AS candidate,
  (SELECT count(*) FROM staged WHERE code_insee IS NULL OR nom_voie IS NULL OR numero IS NULL OR rep IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT DISTINCT code_insee, nom_voie, numero, rep FROM staged WHERE NOT (code_insee IS NULL OR nom_voie IS NULL OR numero IS NULL OR rep IS NULL))) AS distinct_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged WHERE NOT (code_insee IS NULL OR nom_voie IS NULL OR numero IS NULL OR rep IS NULL) GROUP BY code_insee, nom_voie, numero, rep) WHERE n > 1) AS repeated_rows
UNION ALL SELECT 'code_insee,id_voie,numero,rep' AS candidate,
  (SELECT count(*) FROM staged WHERE code_insee IS NULL OR id_voie IS NULL OR numero IS NULL OR rep IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT DISTINCT code_insee, id_voie, numero, rep FROM staged WHERE NOT (code_insee IS NULL OR id_voie IS NULL OR numero IS NULL OR rep IS NULL))) AS distinct_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged WHERE NOT (code_insee IS NULL OR id_voie IS NULL OR numero IS NULL OR rep IS NULL) GROUP BY code_insee, id_voie, numero, rep) WHERE n > 1) AS repeated_rows
UNION ALL SELECT 'lon,lat' AS candidate,
  (SELECT count(*) FROM staged WHERE lon IS NULL OR lat IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT DISTINCT lon, lat FROM staged WHERE NOT (lon IS NULL OR lat IS NULL))) AS distinct_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged WHERE NOT (lon IS NULL OR lat IS NULL) GROUP BY lon, lat) WHERE n > 1) AS repeated_rows)
