-- The six registry tables and the flat registry, built from the staged rows.
communes AS (
  SELECT c.code_insee, w.nom_commune, CASE WHEN starts_with(c.code_insee, '97') OR starts_with(c.code_insee, '98') THEN substr(c.code_insee, 1, 3) ELSE substr(c.code_insee, 1, 2) END AS code_departement
  FROM (SELECT DISTINCT code_insee FROM staged WHERE code_insee IS NOT NULL) c
  LEFT JOIN (SELECT code_insee, nom_commune FROM (SELECT code_insee, nom_commune, count(*) AS n FROM staged WHERE TRUE AND nom_commune IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY n DESC, nom_commune) = 1) w USING (code_insee)),
former_communes AS (
  SELECT c.code_insee, c.code_insee_ancienne_commune, w.nom_ancienne_commune, CASE WHEN starts_with(c.code_insee, '97') OR starts_with(c.code_insee, '98') THEN substr(c.code_insee, 1, 3) ELSE substr(c.code_insee, 1, 2) END AS code_departement
  FROM (SELECT DISTINCT code_insee, code_insee_ancienne_commune FROM staged
        WHERE code_insee IS NOT NULL AND code_insee_ancienne_commune IS NOT NULL) c
  LEFT JOIN (SELECT code_insee, code_insee_ancienne_commune, nom_ancienne_commune FROM (SELECT code_insee, code_insee_ancienne_commune, nom_ancienne_commune, count(*) AS n FROM staged WHERE TRUE AND nom_ancienne_commune IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY code_insee, code_insee_ancienne_commune ORDER BY n DESC, nom_ancienne_commune) = 1) w
    USING (code_insee, code_insee_ancienne_commune)),
postal_links AS (
  SELECT c.code_insee, c.code_postal, w.libelle_acheminement, c.address_rows_count, CASE WHEN starts_with(c.code_insee, '97') OR starts_with(c.code_insee, '98') THEN substr(c.code_insee, 1, 3) ELSE substr(c.code_insee, 1, 2) END AS code_departement
  FROM (SELECT code_insee, code_postal, count(*) AS address_rows_count FROM staged
        WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL GROUP BY ALL) c
  LEFT JOIN (SELECT code_insee, code_postal, libelle_acheminement FROM (SELECT code_insee, code_postal, libelle_acheminement, count(*) AS n FROM staged WHERE TRUE AND libelle_acheminement IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY code_insee, code_postal ORDER BY n DESC, libelle_acheminement) = 1) w USING (code_insee, code_postal)),
street_names AS (
  SELECT id_voie, nom_voie, n FROM (
    SELECT id_voie, nom_voie, count(*) AS n FROM staged WHERE id_voie IS NOT NULL AND nom_voie IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id_voie ORDER BY n DESC, nom_voie) = 1),
street_labels AS (
  SELECT s.id_voie, s.nom_afnor FROM (
    SELECT st.id_voie, st.nom_afnor, count(*) AS n FROM staged st JOIN street_names sn
      ON st.id_voie = sn.id_voie AND st.nom_voie = sn.nom_voie
    WHERE st.nom_afnor IS NOT NULL GROUP BY ALL) s
  QUALIFY row_number() OVER (PARTITION BY s.id_voie ORDER BY s.n DESC, s.nom_afnor) = 1),
streets AS (
  SELECT k.id_voie, split_part(k.id_voie, '_', 1) AS code_insee, f.id_fantoir, sn.nom_voie, sl.nom_afnor,
    CASE WHEN trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(sn.nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) IS NULL THEN NULL ELSE coalesce(CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(sn.nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+ [^ ]+)( |$)', 1) WHEN 'GDE RUE' THEN 'GRANDE RUE' WHEN 'GRANDE RUE' THEN 'GRANDE RUE' WHEN 'LIEU DIT' THEN 'LIEU DIT' WHEN 'ROND POINT' THEN 'ROND POINT' END, CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(sn.nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+)( |$)', 1) WHEN 'ALL' THEN 'ALLEE' WHEN 'ALLEE' THEN 'ALLEE' WHEN 'AV' THEN 'AVENUE' WHEN 'AVENUE' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD' WHEN 'BOUCLE' THEN 'BOUCLE' WHEN 'BOULEVARD' THEN 'BOULEVARD' WHEN 'CHEM' THEN 'CHEMIN' WHEN 'CHEMIN' THEN 'CHEMIN' WHEN 'CITE' THEN 'CITE' WHEN 'CLOS' THEN 'CLOS' WHEN 'COURS' THEN 'COURS' WHEN 'FAUBOURG' THEN 'FAUBOURG' WHEN 'FG' THEN 'FAUBOURG' WHEN 'HAM' THEN 'HAMEAU' WHEN 'HAMEAU' THEN 'HAMEAU' WHEN 'IMP' THEN 'IMPASSE' WHEN 'IMPASSE' THEN 'IMPASSE' WHEN 'LOT' THEN 'LOTISSEMENT' WHEN 'LOTISSEMENT' THEN 'LOTISSEMENT' WHEN 'MONTEE' THEN 'MONTEE' WHEN 'PASSAGE' THEN 'PASSAGE' WHEN 'PL' THEN 'PLACE' WHEN 'PLACE' THEN 'PLACE' WHEN 'QUAI' THEN 'QUAI' WHEN 'R' THEN 'RUE' WHEN 'RES' THEN 'RESIDENCE' WHEN 'RESIDENCE' THEN 'RESIDENCE' WHEN 'ROUTE' THEN 'ROUTE' WHEN 'RTE' THEN 'ROUTE' WHEN 'RUE' THEN 'RUE' WHEN 'RUELLE' THEN 'RUELLE' WHEN 'SENTIER' THEN 'SENTIER' WHEN 'SQ' THEN 'SQUARE' WHEN 'SQUARE' THEN 'SQUARE' WHEN 'VOIE' THEN 'VOIE' END, 'AUTRE') END AS type_voie, sv.source_nom_voie, CASE WHEN starts_with(split_part(k.id_voie, '_', 1), '97') OR starts_with(split_part(k.id_voie, '_', 1), '98') THEN substr(split_part(k.id_voie, '_', 1), 1, 3) ELSE substr(split_part(k.id_voie, '_', 1), 1, 2) END AS code_departement
  FROM (SELECT DISTINCT id_voie FROM staged WHERE id_voie IS NOT NULL) k
  LEFT JOIN (SELECT id_voie, id_fantoir FROM (SELECT id_voie, id_fantoir, count(*) AS n FROM staged WHERE TRUE AND id_fantoir IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY id_voie ORDER BY n DESC, id_fantoir) = 1) f USING (id_voie)
  LEFT JOIN street_names sn USING (id_voie)
  LEFT JOIN street_labels sl USING (id_voie)
  LEFT JOIN (SELECT id_voie, source_nom_voie FROM (SELECT id_voie, source_nom_voie, count(*) AS n FROM staged WHERE TRUE AND source_nom_voie IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY id_voie ORDER BY n DESC, source_nom_voie) = 1) sv USING (id_voie)),
winners AS (
  SELECT * FROM staged WHERE id IS NOT NULL AND code_insee IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    CASE WHEN certification_commune THEN 0 WHEN NOT certification_commune THEN 1 ELSE 2 END,
    CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 0 ELSE 1 END,
    id ASC NULLS FIRST, id_fantoir ASC NULLS FIRST, numero ASC NULLS FIRST, rep ASC NULLS FIRST, nom_voie ASC NULLS FIRST, code_postal ASC NULLS FIRST, code_insee ASC NULLS FIRST, nom_commune ASC NULLS FIRST, code_insee_ancienne_commune ASC NULLS FIRST, nom_ancienne_commune ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST, lon ASC NULLS FIRST, lat ASC NULLS FIRST, type_position ASC NULLS FIRST, alias ASC NULLS FIRST, nom_ld ASC NULLS FIRST, libelle_acheminement ASC NULLS FIRST, nom_afnor ASC NULLS FIRST, source_position ASC NULLS FIRST, source_nom_voie ASC NULLS FIRST, certification_commune ASC NULLS FIRST, cad_parcelles ASC NULLS FIRST) = 1),
adresse AS (
  SELECT id, id_voie, code_insee, code_postal, code_insee_ancienne_commune, numero, rep, x, y, lon, lat,
    type_position, source_position, alias, nom_ld, certification_commune, code_departement,
    TIMESTAMPTZ '2024-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS updated_at
  FROM winners),
parcel_links AS (
  SELECT id, unnest(cad_parcelles) AS id_parcelle, code_departement FROM winners),
flat AS (
  SELECT a.id, s.id_fantoir, a.numero, a.rep, s.nom_voie, a.code_postal, a.code_insee, c.nom_commune,
    a.code_insee_ancienne_commune, f.nom_ancienne_commune, a.x, a.y, a.lon, a.lat, a.type_position, a.alias,
    a.nom_ld, p.libelle_acheminement, s.nom_afnor, a.source_position, s.source_nom_voie, a.certification_commune,
    coalesce(pl.cad_parcelles, []::VARCHAR[]) AS cad_parcelles, a.code_departement, a.id_voie, s.type_voie,
    a.created_at, a.updated_at
  FROM adresse a
  LEFT JOIN streets s USING (id_voie)
  LEFT JOIN communes c ON c.code_insee = a.code_insee
  LEFT JOIN postal_links p ON p.code_insee = a.code_insee AND p.code_postal = a.code_postal
  LEFT JOIN former_communes f ON f.code_insee = a.code_insee AND f.code_insee_ancienne_commune = a.code_insee_ancienne_commune
  LEFT JOIN (SELECT id, list_sort(list(id_parcelle)) AS cad_parcelles FROM parcel_links GROUP BY id) pl ON pl.id = a.id)
