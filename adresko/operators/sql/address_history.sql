, states AS (
  SELECT id, change_seq, change_ts, numero, rep, code_postal, code_insee, code_insee_ancienne_commune, x, y, lon, lat, type_position, source_position, alias, nom_ld, certification_commune, cad_parcelles FROM validated_changes WHERE accepted
  UNION ALL SELECT id, NULL, NULL, numero, rep, code_postal, code_insee, code_insee_ancienne_commune, x, y, lon, lat, type_position, source_position, alias, nom_ld, certification_commune, cad_parcelles FROM flat),
versions AS (
  SELECT *, lag(s) OVER (PARTITION BY id ORDER BY change_seq IS NOT NULL, change_ts, change_seq) AS old,
    count(change_seq) OVER (PARTITION BY id ORDER BY change_seq IS NOT NULL, change_ts, change_seq) AS version
  FROM states s),
compared AS (
  SELECT *, CASE WHEN old IS NULL THEN [] ELSE list_filter([
    CASE WHEN numero IS DISTINCT FROM old.numero THEN 'numero' END,
    CASE WHEN rep IS DISTINCT FROM old.rep THEN 'rep' END,
    CASE WHEN code_postal IS DISTINCT FROM old.code_postal THEN 'code_postal' END,
    CASE WHEN code_insee IS DISTINCT FROM old.code_insee THEN 'code_insee' END,
    CASE WHEN code_insee_ancienne_commune IS DISTINCT FROM old.code_insee_ancienne_commune THEN 'code_insee_ancienne_commune' END,
    CASE WHEN x IS DISTINCT FROM old.x THEN 'x' END,
    CASE WHEN y IS DISTINCT FROM old.y THEN 'y' END,
    CASE WHEN lon IS DISTINCT FROM old.lon THEN 'lon' END,
    CASE WHEN lat IS DISTINCT FROM old.lat THEN 'lat' END,
    CASE WHEN type_position IS DISTINCT FROM old.type_position THEN 'type_position' END,
    CASE WHEN source_position IS DISTINCT FROM old.source_position THEN 'source_position' END,
    CASE WHEN alias IS DISTINCT FROM old.alias THEN 'alias' END,
    CASE WHEN nom_ld IS DISTINCT FROM old.nom_ld THEN 'nom_ld' END,
    CASE WHEN certification_commune IS DISTINCT FROM old.certification_commune THEN 'certification_commune' END,
    CASE WHEN cad_parcelles IS DISTINCT FROM old.cad_parcelles THEN 'cad_parcelles' END
  ], lambda c: c IS NOT NULL) END AS changed_columns FROM versions WHERE change_seq IS NOT NULL)
SELECT id, version, change_seq, change_ts, CASE WHEN old IS NULL THEN 'inserted' WHEN len(changed_columns) > 0 THEN 'updated' ELSE 'unchanged' END AS action, changed_columns
FROM compared
