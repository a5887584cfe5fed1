SELECT 'flat' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_fantoir IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN numero IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN rep IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_postal IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN x IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN alias IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ld IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN libelle_acheminement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_afnor IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN cad_parcelles IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_file IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_voie IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id)), 0) + coalesce(octet_length(encode(id_fantoir)), 0) + CASE WHEN numero IS NOT NULL THEN 4 ELSE 0 END + coalesce(octet_length(encode(rep)), 0) + coalesce(octet_length(encode(nom_voie)), 0) + coalesce(octet_length(encode(code_postal)), 0) + coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(nom_commune)), 0) + coalesce(octet_length(encode(code_insee_ancienne_commune)), 0) + coalesce(octet_length(encode(nom_ancienne_commune)), 0) + CASE WHEN x IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 8 ELSE 0 END + coalesce(octet_length(encode(type_position)), 0) + coalesce(octet_length(encode(alias)), 0) + coalesce(octet_length(encode(nom_ld)), 0) + coalesce(octet_length(encode(libelle_acheminement)), 0) + coalesce(octet_length(encode(nom_afnor)), 0) + coalesce(octet_length(encode(source_position)), 0) + coalesce(octet_length(encode(source_nom_voie)), 0) + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + coalesce(list_sum(list_transform(cad_parcelles, lambda e: coalesce(octet_length(encode(e)), 0))), 0) + coalesce(octet_length(encode(source_file)), 0) + coalesce(octet_length(encode(code_departement)), 0) + coalesce(octet_length(encode(id_voie)), 0) + coalesce(octet_length(encode(type_voie)), 0)), 0) AS BIGINT) AS value_bytes FROM staged
UNION ALL SELECT 'commune' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(nom_commune)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM communes
UNION ALL SELECT 'ancienne_commune' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_insee_ancienne_commune)), 0) + coalesce(octet_length(encode(nom_ancienne_commune)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM former_communes
UNION ALL SELECT 'commune_code_postal' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_postal IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN libelle_acheminement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN address_rows_count IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_postal)), 0) + coalesce(octet_length(encode(libelle_acheminement)), 0) + CASE WHEN address_rows_count IS NOT NULL THEN 8 ELSE 0 END + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM postal_links
UNION ALL SELECT 'voie' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_fantoir IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_afnor IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id_voie)), 0) + coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(id_fantoir)), 0) + coalesce(octet_length(encode(nom_voie)), 0) + coalesce(octet_length(encode(nom_afnor)), 0) + coalesce(octet_length(encode(type_voie)), 0) + coalesce(octet_length(encode(source_nom_voie)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM streets
UNION ALL SELECT 'adresse' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_postal IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN numero IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN rep IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN x IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN alias IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ld IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN created_at IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN updated_at IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id)), 0) + coalesce(octet_length(encode(id_voie)), 0) + coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_postal)), 0) + coalesce(octet_length(encode(code_insee_ancienne_commune)), 0) + CASE WHEN numero IS NOT NULL THEN 4 ELSE 0 END + coalesce(octet_length(encode(rep)), 0) + CASE WHEN x IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 8 ELSE 0 END + coalesce(octet_length(encode(type_position)), 0) + coalesce(octet_length(encode(source_position)), 0) + coalesce(octet_length(encode(alias)), 0) + coalesce(octet_length(encode(nom_ld)), 0) + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + coalesce(octet_length(encode(code_departement)), 0) + CASE WHEN created_at IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN updated_at IS NOT NULL THEN 8 ELSE 0 END), 0) AS BIGINT) AS value_bytes FROM adresse
UNION ALL SELECT 'adresse_parcelle' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_parcelle IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id)), 0) + coalesce(octet_length(encode(id_parcelle)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM parcel_links
UNION ALL SELECT 'registry_total', sum(rows), CAST(sum(filled_cells) AS BIGINT), CAST(sum(value_bytes) AS BIGINT) FROM (
SELECT 'commune' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(nom_commune)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM communes
UNION ALL SELECT 'ancienne_commune' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_insee_ancienne_commune)), 0) + coalesce(octet_length(encode(nom_ancienne_commune)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM former_communes
UNION ALL SELECT 'commune_code_postal' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_postal IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN libelle_acheminement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN address_rows_count IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_postal)), 0) + coalesce(octet_length(encode(libelle_acheminement)), 0) + CASE WHEN address_rows_count IS NOT NULL THEN 8 ELSE 0 END + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM postal_links
UNION ALL SELECT 'voie' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_fantoir IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_afnor IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_nom_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id_voie)), 0) + coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(id_fantoir)), 0) + coalesce(octet_length(encode(nom_voie)), 0) + coalesce(octet_length(encode(nom_afnor)), 0) + coalesce(octet_length(encode(type_voie)), 0) + coalesce(octet_length(encode(source_nom_voie)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM streets
UNION ALL SELECT 'adresse' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_voie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_postal IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_insee_ancienne_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN numero IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN rep IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN x IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN type_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN source_position IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN alias IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN nom_ld IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN created_at IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN updated_at IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id)), 0) + coalesce(octet_length(encode(id_voie)), 0) + coalesce(octet_length(encode(code_insee)), 0) + coalesce(octet_length(encode(code_postal)), 0) + coalesce(octet_length(encode(code_insee_ancienne_commune)), 0) + CASE WHEN numero IS NOT NULL THEN 4 ELSE 0 END + coalesce(octet_length(encode(rep)), 0) + CASE WHEN x IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN y IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lon IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN lat IS NOT NULL THEN 8 ELSE 0 END + coalesce(octet_length(encode(type_position)), 0) + coalesce(octet_length(encode(source_position)), 0) + coalesce(octet_length(encode(alias)), 0) + coalesce(octet_length(encode(nom_ld)), 0) + CASE WHEN certification_commune IS NOT NULL THEN 1 ELSE 0 END + coalesce(octet_length(encode(code_departement)), 0) + CASE WHEN created_at IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN updated_at IS NOT NULL THEN 8 ELSE 0 END), 0) AS BIGINT) AS value_bytes FROM adresse
UNION ALL SELECT 'adresse_parcelle' AS table_name, count(*) AS rows, CAST(coalesce(sum(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN id_parcelle IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN code_departement IS NOT NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS filled_cells, CAST(coalesce(sum(coalesce(octet_length(encode(id)), 0) + coalesce(octet_length(encode(id_parcelle)), 0) + coalesce(octet_length(encode(code_departement)), 0)), 0) AS BIGINT) AS value_bytes FROM parcel_links)
