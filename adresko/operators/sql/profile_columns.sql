SELECT 1 AS position, 'id' AS column_name, count(id) AS non_null, count(DISTINCT id) AS distinct_count, min(id) AS min_value, max(id) AS max_value, CAST(min(length(id)) AS INTEGER) AS min_length, CAST(max(length(id)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 2 AS position, 'id_fantoir' AS column_name, count(id_fantoir) AS non_null, count(DISTINCT id_fantoir) AS distinct_count, min(id_fantoir) AS min_value, max(id_fantoir) AS max_value, CAST(min(length(id_fantoir)) AS INTEGER) AS min_length, CAST(max(length(id_fantoir)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 3 AS position, 'numero' AS column_name, count(numero) AS non_null, count(DISTINCT numero) AS distinct_count, min(numero) AS min_value, max(numero) AS max_value, CAST(min(length(numero)) AS INTEGER) AS min_length, CAST(max(length(numero)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 4 AS position, 'rep' AS column_name, count(rep) AS non_null, count(DISTINCT rep) AS distinct_count, min(rep) AS min_value, max(rep) AS max_value, CAST(min(length(rep)) AS INTEGER) AS min_length, CAST(max(length(rep)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 5 AS position, 'nom_voie' AS column_name, count(nom_voie) AS non_null, count(DISTINCT nom_voie) AS distinct_count, min(nom_voie) AS min_value, max(nom_voie) AS max_value, CAST(min(length(nom_voie)) AS INTEGER) AS min_length, CAST(max(length(nom_voie)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 6 AS position, 'code_postal' AS column_name, count(code_postal) AS non_null, count(DISTINCT code_postal) AS distinct_count, min(code_postal) AS min_value, max(code_postal) AS max_value, CAST(min(length(code_postal)) AS INTEGER) AS min_length, CAST(max(length(code_postal)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 7 AS position, 'code_insee' AS column_name, count(code_insee) AS non_null, count(DISTINCT code_insee) AS distinct_count, min(code_insee) AS min_value, max(code_insee) AS max_value, CAST(min(length(code_insee)) AS INTEGER) AS min_length, CAST(max(length(code_insee)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 8 AS position, 'nom_commune' AS column_name, count(nom_commune) AS non_null, count(DISTINCT nom_commune) AS distinct_count, min(nom_commune) AS min_value, max(nom_commune) AS max_value, CAST(min(length(nom_commune)) AS INTEGER) AS min_length, CAST(max(length(nom_commune)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 9 AS position, 'code_insee_ancienne_commune' AS column_name, count(code_insee_ancienne_commune) AS non_null, count(DISTINCT code_insee_ancienne_commune) AS distinct_count, min(code_insee_ancienne_commune) AS min_value, max(code_insee_ancienne_commune) AS max_value, CAST(min(length(code_insee_ancienne_commune)) AS INTEGER) AS min_length, CAST(max(length(code_insee_ancienne_commune)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 10 AS position, 'nom_ancienne_commune' AS column_name, count(nom_ancienne_commune) AS non_null, count(DISTINCT nom_ancienne_commune) AS distinct_count, min(nom_ancienne_commune) AS min_value, max(nom_ancienne_commune) AS max_value, CAST(min(length(nom_ancienne_commune)) AS INTEGER) AS min_length, CAST(max(length(nom_ancienne_commune)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 11 AS position, 'x' AS column_name, count(x) AS non_null, count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value, CAST(min(length(x)) AS INTEGER) AS min_length, CAST(max(length(x)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 12 AS position, 'y' AS column_name, count(y) AS non_null, count(DISTINCT y) AS distinct_count, min(y) AS min_value, max(y) AS max_value, CAST(min(length(y)) AS INTEGER) AS min_length, CAST(max(length(y)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 13 AS position, 'lon' AS column_name, count(lon) AS non_null, count(DISTINCT lon) AS distinct_count, min(lon) AS min_value, max(lon) AS max_value, CAST(min(length(lon)) AS INTEGER) AS min_length, CAST(max(length(lon)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 14 AS position, 'lat' AS column_name, count(lat) AS non_null, count(DISTINCT lat) AS distinct_count, min(lat) AS min_value, max(lat) AS max_value, CAST(min(length(lat)) AS INTEGER) AS min_length, CAST(max(length(lat)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 15 AS position, 'type_position' AS column_name, count(type_position) AS non_null, count(DISTINCT type_position) AS distinct_count, min(type_position) AS min_value, max(type_position) AS max_value, CAST(min(length(type_position)) AS INTEGER) AS min_length, CAST(max(length(type_position)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 16 AS position, 'alias' AS column_name, count(alias) AS non_null, count(DISTINCT alias) AS distinct_count, min(alias) AS min_value, max(alias) AS max_value, CAST(min(length(alias)) AS INTEGER) AS min_length, CAST(max(length(alias)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 17 AS position, 'nom_ld' AS column_name, count(nom_ld) AS non_null, count(DISTINCT nom_ld) AS distinct_count, min(nom_ld) AS min_value, max(nom_ld) AS max_value, CAST(min(length(nom_ld)) AS INTEGER) AS min_length, CAST(max(length(nom_ld)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 18 AS position, 'libelle_acheminement' AS column_name, count(libelle_acheminement) AS non_null, count(DISTINCT libelle_acheminement) AS distinct_count, min(libelle_acheminement) AS min_value, max(libelle_acheminement) AS max_value, CAST(min(length(libelle_acheminement)) AS INTEGER) AS min_length, CAST(max(length(libelle_acheminement)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 19 AS position, 'nom_afnor' AS column_name, count(nom_afnor) AS non_null, count(DISTINCT nom_afnor) AS distinct_count, min(nom_afnor) AS min_value, max(nom_afnor) AS max_value, CAST(min(length(nom_afnor)) AS INTEGER) AS min_length, CAST(max(length(nom_afnor)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 20 AS position, 'source_position' AS column_name, count(source_position) AS non_null, count(DISTINCT source_position) AS distinct_count, min(source_position) AS min_value, max(source_position) AS max_value, CAST(min(length(source_position)) AS INTEGER) AS min_length, CAST(max(length(source_position)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 21 AS position, 'source_nom_voie' AS column_name, count(source_nom_voie) AS non_null, count(DISTINCT source_nom_voie) AS distinct_count, min(source_nom_voie) AS min_value, max(source_nom_voie) AS max_value, CAST(min(length(source_nom_voie)) AS INTEGER) AS min_length, CAST(max(length(source_nom_voie)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 22 AS position, 'certification_commune' AS column_name, count(certification_commune) AS non_null, count(DISTINCT certification_commune) AS distinct_count, min(certification_commune) AS min_value, max(certification_commune) AS max_value, CAST(min(length(certification_commune)) AS INTEGER) AS min_length, CAST(max(length(certification_commune)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 23 AS position, 'cad_parcelles' AS column_name, count(cad_parcelles) AS non_null, count(DISTINCT cad_parcelles) AS distinct_count, min(cad_parcelles) AS min_value, max(cad_parcelles) AS max_value, CAST(min(length(cad_parcelles)) AS INTEGER) AS min_length, CAST(max(length(cad_parcelles)) AS INTEGER) AS max_length FROM address_rows
UNION ALL SELECT 24 AS position, 'source_file' AS column_name, count(source_file) AS non_null, count(DISTINCT source_file) AS distinct_count, min(source_file) AS min_value, max(source_file) AS max_value, CAST(min(length(source_file)) AS INTEGER) AS min_length, CAST(max(length(source_file)) AS INTEGER) AS max_length FROM address_rows
