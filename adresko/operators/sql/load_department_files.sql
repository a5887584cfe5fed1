SELECT file_name, line_no,
  nullif(replace(fields[1], '"', ''), '') AS id,
  nullif(replace(fields[2], '"', ''), '') AS id_fantoir,
  nullif(replace(fields[3], '"', ''), '') AS numero,
  nullif(replace(fields[4], '"', ''), '') AS rep,
  nullif(replace(fields[5], '"', ''), '') AS nom_voie,
  nullif(replace(fields[6], '"', ''), '') AS code_postal,
  nullif(replace(fields[7], '"', ''), '') AS code_insee,
  nullif(replace(fields[8], '"', ''), '') AS nom_commune,
  nullif(replace(fields[9], '"', ''), '') AS code_insee_ancienne_commune,
  nullif(replace(fields[10], '"', ''), '') AS nom_ancienne_commune,
  nullif(replace(fields[11], '"', ''), '') AS x,
  nullif(replace(fields[12], '"', ''), '') AS y,
  nullif(replace(fields[13], '"', ''), '') AS lon,
  nullif(replace(fields[14], '"', ''), '') AS lat,
  nullif(replace(fields[15], '"', ''), '') AS type_position,
  nullif(replace(fields[16], '"', ''), '') AS alias,
  nullif(replace(fields[17], '"', ''), '') AS nom_ld,
  nullif(replace(fields[18], '"', ''), '') AS libelle_acheminement,
  nullif(replace(fields[19], '"', ''), '') AS nom_afnor,
  nullif(replace(fields[20], '"', ''), '') AS source_position,
  nullif(replace(fields[21], '"', ''), '') AS source_nom_voie,
  nullif(replace(fields[22], '"', ''), '') AS certification_commune,
  nullif(replace(fields[23], '"', ''), '') AS cad_parcelles,
  nullif(regexp_extract(file_name, 'adresses-([^/]+)[.]csv$', 1), '') AS code_departement
FROM reasoned WHERE reason IS NULL AND line_no > 1
