SELECT *, CASE WHEN max_left_per_right > 1 AND max_right_per_left > 1 THEN 'N:M'
  ELSE (CASE WHEN max_left_per_right > 1 THEN 'N' ELSE '1' END) || ':' || (CASE WHEN max_right_per_left > 1 THEN 'N' ELSE '1' END) END AS cardinality FROM (
SELECT 'code_insee' AS left_column, 'code_postal' AS right_column,
  (SELECT count(*) FROM (SELECT DISTINCT code_insee AS l, code_postal AS r FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL)) AS pairs,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, code_postal AS r FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL) GROUP BY l)) AS min_right_per_left,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, code_postal AS r FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL) GROUP BY l)) AS max_right_per_left,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, code_postal AS r FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL) GROUP BY r)) AS min_left_per_right,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, code_postal AS r FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL) GROUP BY r)) AS max_left_per_right
UNION ALL SELECT 'code_insee' AS left_column, 'id_voie' AS right_column,
  (SELECT count(*) FROM (SELECT DISTINCT code_insee AS l, id_voie AS r FROM staged WHERE code_insee IS NOT NULL AND id_voie IS NOT NULL)) AS pairs,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, id_voie AS r FROM staged WHERE code_insee IS NOT NULL AND id_voie IS NOT NULL) GROUP BY l)) AS min_right_per_left,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, id_voie AS r FROM staged WHERE code_insee IS NOT NULL AND id_voie IS NOT NULL) GROUP BY l)) AS max_right_per_left,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, id_voie AS r FROM staged WHERE code_insee IS NOT NULL AND id_voie IS NOT NULL) GROUP BY r)) AS min_left_per_right,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT code_insee AS l, id_voie AS r FROM staged WHERE code_insee IS NOT NULL AND id_voie IS NOT NULL) GROUP BY r)) AS max_left_per_right
UNION ALL SELECT 'id_voie' AS left_column, 'id' AS right_column,
  (SELECT count(*) FROM (SELECT DISTINCT id_voie AS l, id AS r FROM staged WHERE id_voie IS NOT NULL AND id IS NOT NULL)) AS pairs,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id_voie AS l, id AS r FROM staged WHERE id_voie IS NOT NULL AND id IS NOT NULL) GROUP BY l)) AS min_right_per_left,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id_voie AS l, id AS r FROM staged WHERE id_voie IS NOT NULL AND id IS NOT NULL) GROUP BY l)) AS max_right_per_left,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id_voie AS l, id AS r FROM staged WHERE id_voie IS NOT NULL AND id IS NOT NULL) GROUP BY r)) AS min_left_per_right,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id_voie AS l, id AS r FROM staged WHERE id_voie IS NOT NULL AND id IS NOT NULL) GROUP BY r)) AS max_left_per_right
UNION ALL SELECT 'id' AS left_column, 'parcel' AS right_column,
  (SELECT count(*) FROM (SELECT DISTINCT id AS l, unnest(cad_parcelles) AS r FROM staged WHERE id IS NOT NULL)) AS pairs,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id AS l, unnest(cad_parcelles) AS r FROM staged WHERE id IS NOT NULL) GROUP BY l)) AS min_right_per_left,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id AS l, unnest(cad_parcelles) AS r FROM staged WHERE id IS NOT NULL) GROUP BY l)) AS max_right_per_left,
  (SELECT min(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id AS l, unnest(cad_parcelles) AS r FROM staged WHERE id IS NOT NULL) GROUP BY r)) AS min_left_per_right,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT id AS l, unnest(cad_parcelles) AS r FROM staged WHERE id IS NOT NULL) GROUP BY r)) AS max_left_per_right)
