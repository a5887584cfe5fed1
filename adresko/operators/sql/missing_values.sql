SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL OR regexp_full_match(id, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'id_fantoir' AS column_name, count(*) FILTER (WHERE id_fantoir IS NULL OR regexp_full_match(id_fantoir, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'numero' AS column_name, count(*) FILTER (WHERE numero IS NULL OR regexp_full_match(numero, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'rep' AS column_name, count(*) FILTER (WHERE rep IS NULL OR regexp_full_match(rep, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'nom_voie' AS column_name, count(*) FILTER (WHERE nom_voie IS NULL OR regexp_full_match(nom_voie, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'code_postal' AS column_name, count(*) FILTER (WHERE code_postal IS NULL OR regexp_full_match(code_postal, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'code_insee' AS column_name, count(*) FILTER (WHERE code_insee IS NULL OR regexp_full_match(code_insee, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'nom_commune' AS column_name, count(*) FILTER (WHERE nom_commune IS NULL OR regexp_full_match(nom_commune, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'code_insee_ancienne_commune' AS column_name, count(*) FILTER (WHERE code_insee_ancienne_commune IS NULL OR regexp_full_match(code_insee_ancienne_commune, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'nom_ancienne_commune' AS column_name, count(*) FILTER (WHERE nom_ancienne_commune IS NULL OR regexp_full_match(nom_ancienne_commune, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'x' AS column_name, count(*) FILTER (WHERE x IS NULL OR regexp_full_match(x, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'y' AS column_name, count(*) FILTER (WHERE y IS NULL OR regexp_full_match(y, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'lon' AS column_name, count(*) FILTER (WHERE lon IS NULL OR regexp_full_match(lon, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'lat' AS column_name, count(*) FILTER (WHERE lat IS NULL OR regexp_full_match(lat, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'type_position' AS column_name, count(*) FILTER (WHERE type_position IS NULL OR regexp_full_match(type_position, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'alias' AS column_name, count(*) FILTER (WHERE alias IS NULL OR regexp_full_match(alias, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'nom_ld' AS column_name, count(*) FILTER (WHERE nom_ld IS NULL OR regexp_full_match(nom_ld, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'libelle_acheminement' AS column_name, count(*) FILTER (WHERE libelle_acheminement IS NULL OR regexp_full_match(libelle_acheminement, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'nom_afnor' AS column_name, count(*) FILTER (WHERE nom_afnor IS NULL OR regexp_full_match(nom_afnor, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'source_position' AS column_name, count(*) FILTER (WHERE source_position IS NULL OR regexp_full_match(source_position, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'source_nom_voie' AS column_name, count(*) FILTER (WHERE source_nom_voie IS NULL OR regexp_full_match(source_nom_voie, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'certification_commune' AS column_name, count(*) FILTER (WHERE certification_commune IS NULL OR regexp_full_match(certification_commune, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'cad_parcelles' AS column_name, count(*) FILTER (WHERE cad_parcelles IS NULL OR regexp_full_match(cad_parcelles, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows UNION ALL SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL OR regexp_full_match(source_file, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS missing, count(*) AS total, missing / total AS missing_share FROM address_rows
