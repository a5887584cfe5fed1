, obs AS (SELECT code_insee, code_postal, count(*) AS n FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL GROUP BY ALL),
ref AS (SELECT DISTINCT code_insee, code_postal FROM postal_ref)
SELECT coalesce(o.code_insee, r.code_insee) AS code_insee, coalesce(o.code_postal, r.code_postal) AS code_postal,
  CASE WHEN o.code_insee IS NOT NULL AND r.code_insee IS NOT NULL THEN 'matched' WHEN r.code_insee IS NOT NULL THEN 'unused' ELSE 'unknown' END AS status,
  coalesce(o.n, 0) AS address_rows_count
FROM obs o FULL OUTER JOIN ref r ON o.code_insee = r.code_insee AND o.code_postal = r.code_postal
