, requests AS (
  SELECT r.request_id, r.id, nullif(regexp_replace(r.new_nom_voie, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS new_nom_voie, r.requested_at,
    f.nom_voie AS old_nom_voie, f.id_voie, f.id IS NOT NULL AS known
  FROM street_renames r LEFT JOIN flat f ON f.id = r.id),
latest AS (
  SELECT id, request_id AS latest_id FROM requests WHERE known AND new_nom_voie IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1),
checked AS (
  SELECT q.*, CASE WHEN q.id IS NULL OR NOT q.known THEN 'unknown_id' WHEN q.new_nom_voie IS NULL THEN 'empty_name'
    WHEN q.request_id <> l.latest_id THEN 'superseded' END AS checked
  FROM requests q LEFT JOIN latest l ON l.id = q.id)
, street_latest AS (
  SELECT id_voie, request_id AS street_winner FROM checked WHERE checked IS NULL AND id_voie IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_voie ORDER BY requested_at DESC, request_id DESC) = 1),
street_size AS (SELECT id_voie, count(*) AS n FROM adresse WHERE id_voie IS NOT NULL GROUP BY id_voie),
decided AS (
  SELECT c.request_id, c.id, c.id_voie,
    coalesce(c.checked, CASE WHEN c.id_voie IS NULL THEN 'unchanged' WHEN c.request_id <> s.street_winner THEN 'superseded'
      WHEN st.nom_voie IS NOT DISTINCT FROM c.new_nom_voie THEN 'unchanged' ELSE 'applied' END) AS outcome,
    z.n
  FROM checked c LEFT JOIN street_latest s ON s.id_voie = c.id_voie LEFT JOIN streets st ON st.id_voie = c.id_voie
  LEFT JOIN street_size z ON z.id_voie = c.id_voie)
SELECT request_id, id, id_voie, outcome, CASE WHEN outcome = 'applied' THEN coalesce(n, 0) ELSE 0 END AS addresses_touched FROM decided
