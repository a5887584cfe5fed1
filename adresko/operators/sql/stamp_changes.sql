, winners_by_id AS (
  SELECT * FROM validated_changes WHERE accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_seq DESC) = 1),
compared AS (
  SELECT w.id, w.change_seq AS win_seq,
    CASE WHEN f.id IS NULL THEN 'inserted' WHEN w.numero IS NOT DISTINCT FROM f.numero AND w.rep IS NOT DISTINCT FROM f.rep AND w.code_postal IS NOT DISTINCT FROM f.code_postal AND w.code_insee IS NOT DISTINCT FROM f.code_insee AND w.code_insee_ancienne_commune IS NOT DISTINCT FROM f.code_insee_ancienne_commune AND w.x IS NOT DISTINCT FROM f.x AND w.y IS NOT DISTINCT FROM f.y AND w.lon IS NOT DISTINCT FROM f.lon AND w.lat IS NOT DISTINCT FROM f.lat AND w.type_position IS NOT DISTINCT FROM f.type_position AND w.source_position IS NOT DISTINCT FROM f.source_position AND w.alias IS NOT DISTINCT FROM f.alias AND w.nom_ld IS NOT DISTINCT FROM f.nom_ld AND w.certification_commune IS NOT DISTINCT FROM f.certification_commune AND w.cad_parcelles IS NOT DISTINCT FROM f.cad_parcelles THEN 'unchanged' ELSE 'updated' END AS outcome
  FROM winners_by_id w LEFT JOIN flat f ON f.id = w.id)
, ids AS (SELECT id FROM adresse UNION SELECT id FROM winners_by_id)
SELECT i.id, coalesce(c.outcome, 'unchanged') AS change,
  CASE WHEN c.outcome = 'inserted' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE a.created_at END AS created_at,
  CASE WHEN coalesce(c.outcome, 'unchanged') = 'unchanged' THEN a.updated_at ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS updated_at
FROM ids i LEFT JOIN compared c ON c.id = i.id LEFT JOIN adresse a ON a.id = i.id
