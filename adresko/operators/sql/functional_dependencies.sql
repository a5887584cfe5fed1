SELECT *, CASE WHEN rows = 0 THEN NULL ELSE rows_to_remove / rows END AS g3 FROM (
SELECT 'code_insee' AS determinant, 'nom_commune' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(code_insee AS VARCHAR) AS a, CAST(nom_commune AS VARCHAR) AS b, count(*) AS n FROM staged WHERE code_insee IS NOT NULL AND nom_commune IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'code_insee' AS determinant, 'code_postal' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(code_insee AS VARCHAR) AS a, CAST(code_postal AS VARCHAR) AS b, count(*) AS n FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'code_postal' AS determinant, 'code_insee' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(code_postal AS VARCHAR) AS a, CAST(code_insee AS VARCHAR) AS b, count(*) AS n FROM staged WHERE code_postal IS NOT NULL AND code_insee IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'code_insee' AS determinant, 'libelle_acheminement' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(code_insee AS VARCHAR) AS a, CAST(libelle_acheminement AS VARCHAR) AS b, count(*) AS n FROM staged WHERE code_insee IS NOT NULL AND libelle_acheminement IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'id_voie' AS determinant, 'nom_voie' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(id_voie AS VARCHAR) AS a, CAST(nom_voie AS VARCHAR) AS b, count(*) AS n FROM staged WHERE id_voie IS NOT NULL AND nom_voie IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'id_fantoir' AS determinant, 'nom_voie' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(id_fantoir AS VARCHAR) AS a, CAST(nom_voie AS VARCHAR) AS b, count(*) AS n FROM staged WHERE id_fantoir IS NOT NULL AND nom_voie IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'nom_voie' AS determinant, 'nom_afnor' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(nom_voie AS VARCHAR) AS a, CAST(nom_afnor AS VARCHAR) AS b, count(*) AS n FROM staged WHERE nom_voie IS NOT NULL AND nom_afnor IS NOT NULL GROUP BY 1, 2) GROUP BY a)
UNION ALL SELECT 'id' AS determinant, 'numero' AS dependent, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS determinant_values,
  count(*) FILTER (WHERE nb >= 2) AS violating_values, CAST(coalesce(sum(rows - top), 0) AS BIGINT) AS rows_to_remove
FROM (SELECT a, sum(n) AS rows, max(n) AS top, count(*) AS nb FROM (
  SELECT CAST(id AS VARCHAR) AS a, CAST(numero AS VARCHAR) AS b, count(*) AS n FROM staged WHERE id IS NOT NULL AND numero IS NOT NULL GROUP BY 1, 2) GROUP BY a))
