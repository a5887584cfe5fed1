-- Department lines: latest delivery per file, header check, fields and reason.
csv_latest AS (SELECT file_name, max(modified_at) AS latest FROM csv_lines GROUP BY file_name),
kept AS (
  SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.modified_at, l.line_no, l.line
  FROM csv_lines l JOIN csv_latest t ON t.file_name = l.file_name AND l.modified_at = t.latest
  ORDER BY l.file_name, l.line_no),
headers AS (
  SELECT file_name, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') = 'id;id_fantoir;numero;rep;nom_voie;code_postal;code_insee;nom_commune;code_insee_ancienne_commune;nom_ancienne_commune;x;y;lon;lat;type_position;alias;nom_ld;libelle_acheminement;nom_afnor;source_position;source_nom_voie;certification_commune;cad_parcelles' AS header_ok
  FROM kept WHERE line_no = 1),
classified AS (
  SELECT k.*, coalesce(h.header_ok, false) AS header_ok, regexp_replace(k.line, '\r$', '') AS text,
    regexp_extract_all(regexp_replace(k.line, '\r$', '') || ';', '((?:"[^"]*"|[^;"])*);', 1) AS fields
  FROM kept k LEFT JOIN headers h ON h.file_name = k.file_name),
reasoned AS (
  SELECT *, CASE WHEN line_no = 1 AND header_ok THEN NULL WHEN line_no = 1 THEN 'bad_header'
    WHEN NOT header_ok THEN 'file_rejected' WHEN text = '' THEN 'empty'
    WHEN len(fields) <> 23 THEN 'field_count' END AS reason
  FROM classified)
