, loaded_records AS (SELECT nullif(replace(fields[1], '"', ''), '') AS id, nullif(replace(fields[2], '"', ''), '') AS id_fantoir, nullif(replace(fields[3], '"', ''), '') AS numero, nullif(replace(fields[4], '"', ''), '') AS rep, nullif(replace(fields[5], '"', ''), '') AS nom_voie, nullif(replace(fields[6], '"', ''), '') AS code_postal, nullif(replace(fields[7], '"', ''), '') AS code_insee, nullif(replace(fields[8], '"', ''), '') AS nom_commune, nullif(replace(fields[9], '"', ''), '') AS code_insee_ancienne_commune, nullif(replace(fields[10], '"', ''), '') AS nom_ancienne_commune, nullif(replace(fields[11], '"', ''), '') AS x, nullif(replace(fields[12], '"', ''), '') AS y, nullif(replace(fields[13], '"', ''), '') AS lon, nullif(replace(fields[14], '"', ''), '') AS lat, nullif(replace(fields[15], '"', ''), '') AS type_position, nullif(replace(fields[16], '"', ''), '') AS alias, nullif(replace(fields[17], '"', ''), '') AS nom_ld, nullif(replace(fields[18], '"', ''), '') AS libelle_acheminement, nullif(replace(fields[19], '"', ''), '') AS nom_afnor, nullif(replace(fields[20], '"', ''), '') AS source_position, nullif(replace(fields[21], '"', ''), '') AS source_nom_voie, nullif(replace(fields[22], '"', ''), '') AS certification_commune, nullif(replace(fields[23], '"', ''), '') AS cad_parcelles, file_name AS source_file FROM reasoned WHERE reason IS NULL AND line_no > 1),
staged_new AS (SELECT id, id_fantoir, numero, rep, nom_voie, code_postal, code_insee, nom_commune, code_insee_ancienne_commune, nom_ancienne_commune, x, y, lon, lat, type_position, alias, nom_ld, libelle_acheminement, nom_afnor, source_position, source_nom_voie, certification_commune, cad_parcelles, source_file, code_departement, id_voie, type_voie FROM (SELECT * , CASE WHEN starts_with(code_insee, '97') OR starts_with(code_insee, '98') THEN substr(code_insee, 1, 3) ELSE substr(code_insee, 1, 2) END AS code_departement,
    CASE WHEN id IS NULL OR len(string_split(id, '_')) < 2 THEN NULL ELSE code_insee || '_' || string_split(id, '_')[2] END AS id_voie,
    CASE WHEN trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) IS NULL THEN NULL ELSE coalesce(CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+ [^ ]+)( |$)', 1) WHEN 'GDE RUE' THEN 'GRANDE RUE' WHEN 'GRANDE RUE' THEN 'GRANDE RUE' WHEN 'LIEU DIT' THEN 'LIEU DIT' WHEN 'ROND POINT' THEN 'ROND POINT' END, CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+)( |$)', 1) WHEN 'ALL' THEN 'ALLEE' WHEN 'ALLEE' THEN 'ALLEE' WHEN 'AV' THEN 'AVENUE' WHEN 'AVENUE' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD' WHEN 'BOUCLE' THEN 'BOUCLE' WHEN 'BOULEVARD' THEN 'BOULEVARD' WHEN 'CHEM' THEN 'CHEMIN' WHEN 'CHEMIN' THEN 'CHEMIN' WHEN 'CITE' THEN 'CITE' WHEN 'CLOS' THEN 'CLOS' WHEN 'COURS' THEN 'COURS' WHEN 'FAUBOURG' THEN 'FAUBOURG' WHEN 'FG' THEN 'FAUBOURG' WHEN 'HAM' THEN 'HAMEAU' WHEN 'HAMEAU' THEN 'HAMEAU' WHEN 'IMP' THEN 'IMPASSE' WHEN 'IMPASSE' THEN 'IMPASSE' WHEN 'LOT' THEN 'LOTISSEMENT' WHEN 'LOTISSEMENT' THEN 'LOTISSEMENT' WHEN 'MONTEE' THEN 'MONTEE' WHEN 'PASSAGE' THEN 'PASSAGE' WHEN 'PL' THEN 'PLACE' WHEN 'PLACE' THEN 'PLACE' WHEN 'QUAI' THEN 'QUAI' WHEN 'R' THEN 'RUE' WHEN 'RES' THEN 'RESIDENCE' WHEN 'RESIDENCE' THEN 'RESIDENCE' WHEN 'ROUTE' THEN 'ROUTE' WHEN 'RTE' THEN 'ROUTE' WHEN 'RUE' THEN 'RUE' WHEN 'RUELLE' THEN 'RUELLE' WHEN 'SENTIER' THEN 'SENTIER' WHEN 'SQ' THEN 'SQUARE' WHEN 'SQUARE' THEN 'SQUARE' WHEN 'VOIE' THEN 'VOIE' END, 'AUTRE') END AS type_voie
  FROM (SELECT source_file,
    id,
    id_fantoir,
    CASE WHEN regexp_full_match(numero, '[0-9]+') THEN TRY_CAST(numero AS INTEGER) END AS numero,
    rep,
    nom_voie,
    code_postal,
    code_insee,
    nom_commune,
    code_insee_ancienne_commune,
    nom_ancienne_commune,
    CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(x AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(y, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(y AS DOUBLE) END AS y,
    CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
    type_position,
    alias,
    nom_ld,
    libelle_acheminement,
    nom_afnor,
    source_position,
    source_nom_voie,
    CASE certification_commune WHEN '1' THEN true WHEN '0' THEN false END AS certification_commune,
    list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(cad_parcelles, ''), '|'), lambda p: regexp_replace(p, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda p: p <> ''))) AS cad_parcelles
    FROM (SELECT nullif(regexp_replace(source_file, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_file,
    nullif(regexp_replace(CAST(id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS id,
    nullif(regexp_replace(CAST(id_fantoir AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS id_fantoir,
    nullif(regexp_replace(CAST(numero AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS numero,
    nullif(regexp_replace(CAST(rep AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS rep,
    nullif(regexp_replace(CAST(nom_voie AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS nom_voie,
    nullif(regexp_replace(CAST(code_postal AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS code_postal,
    nullif(regexp_replace(CAST(code_insee AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS code_insee,
    nullif(regexp_replace(CAST(nom_commune AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS nom_commune,
    nullif(regexp_replace(CAST(code_insee_ancienne_commune AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS code_insee_ancienne_commune,
    nullif(regexp_replace(CAST(nom_ancienne_commune AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS nom_ancienne_commune,
    nullif(regexp_replace(CAST(x AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS x,
    nullif(regexp_replace(CAST(y AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS y,
    nullif(regexp_replace(CAST(lon AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS lon,
    nullif(regexp_replace(CAST(lat AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS lat,
    nullif(regexp_replace(CAST(type_position AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS type_position,
    nullif(regexp_replace(CAST(alias AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS alias,
    nullif(regexp_replace(CAST(nom_ld AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS nom_ld,
    nullif(regexp_replace(CAST(libelle_acheminement AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS libelle_acheminement,
    nullif(regexp_replace(CAST(nom_afnor AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS nom_afnor,
    nullif(regexp_replace(CAST(source_position AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_position,
    nullif(regexp_replace(CAST(source_nom_voie AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_nom_voie,
    nullif(regexp_replace(CAST(certification_commune AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS certification_commune,
    nullif(regexp_replace(CAST(cad_parcelles AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS cad_parcelles
      FROM loaded_records) c0) c1) s),
new_winners AS (
  SELECT * FROM staged_new WHERE id IS NOT NULL AND code_insee IS NOT NULL AND code_departement IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN certification_commune THEN 0 WHEN NOT certification_commune THEN 1 ELSE 2 END, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 0 ELSE 1 END, id ASC NULLS FIRST, id_fantoir ASC NULLS FIRST, numero ASC NULLS FIRST, rep ASC NULLS FIRST, nom_voie ASC NULLS FIRST, code_postal ASC NULLS FIRST, code_insee ASC NULLS FIRST, nom_commune ASC NULLS FIRST, code_insee_ancienne_commune ASC NULLS FIRST, nom_ancienne_commune ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST, lon ASC NULLS FIRST, lat ASC NULLS FIRST, type_position ASC NULLS FIRST, alias ASC NULLS FIRST, nom_ld ASC NULLS FIRST, libelle_acheminement ASC NULLS FIRST, nom_afnor ASC NULLS FIRST, source_position ASC NULLS FIRST, source_nom_voie ASC NULLS FIRST, certification_commune ASC NULLS FIRST, cad_parcelles ASC NULLS FIRST) = 1),
reloaded AS (SELECT DISTINCT code_departement FROM staged_new WHERE code_departement IS NOT NULL)
SELECT o.id, o.code_departement, o.code_insee, o.numero, o.code_postal, o.type_position, o.certification_commune, o.created_at, o.updated_at
FROM adresse o
WHERE o.code_departement NOT IN (SELECT code_departement FROM reloaded) AND o.id NOT IN (SELECT id FROM new_winners)
UNION ALL
SELECT n.id, n.code_departement, n.code_insee, n.numero, n.code_postal, n.type_position, n.certification_commune,
  CASE WHEN o.id IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE o.created_at END,
  CASE WHEN o.id IS NOT NULL AND n.id_voie IS NOT DISTINCT FROM o.id_voie AND n.code_insee IS NOT DISTINCT FROM o.code_insee AND n.code_postal IS NOT DISTINCT FROM o.code_postal AND n.code_insee_ancienne_commune IS NOT DISTINCT FROM o.code_insee_ancienne_commune AND n.numero IS NOT DISTINCT FROM o.numero AND n.rep IS NOT DISTINCT FROM o.rep AND n.x IS NOT DISTINCT FROM o.x AND n.y IS NOT DISTINCT FROM o.y AND n.lon IS NOT DISTINCT FROM o.lon AND n.lat IS NOT DISTINCT FROM o.lat AND n.type_position IS NOT DISTINCT FROM o.type_position AND n.source_position IS NOT DISTINCT FROM o.source_position AND n.alias IS NOT DISTINCT FROM o.alias AND n.nom_ld IS NOT DISTINCT FROM o.nom_ld AND n.certification_commune IS NOT DISTINCT FROM o.certification_commune AND n.code_departement IS NOT DISTINCT FROM o.code_departement THEN o.updated_at ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END
FROM new_winners n LEFT JOIN adresse o ON o.id = n.id
