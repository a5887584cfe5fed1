, requests AS (
  SELECT r.request_id, r.id, regexp_replace(r.new_nom_voie, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS new_nom_voie, r.requested_at,
    f.nom_voie AS old_nom_voie, f.id_voie, f.id IS NOT NULL AS known
  FROM street_renames r LEFT JOIN flat f ON f.id = r.id),
latest AS (
  SELECT id, request_id AS latest_id FROM requests WHERE known AND new_nom_voie <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1),
checked AS (
  SELECT q.*, CASE WHEN q.id IS NULL OR NOT q.known THEN 'unknown_id' WHEN coalesce(q.new_nom_voie, '') = '' THEN 'empty_name'
    WHEN q.request_id <> l.latest_id THEN 'superseded' END AS checked
  FROM requests q LEFT JOIN latest l ON l.id = q.id)
SELECT request_id, id,
  coalesce(checked, CASE WHEN new_nom_voie = old_nom_voie THEN 'unchanged' ELSE 'applied' END) AS outcome, old_nom_voie, new_nom_voie
FROM checked
