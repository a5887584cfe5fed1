, g AS (SELECT count(*) AS n FROM address_rows GROUP BY id, id_fantoir, numero, rep, nom_voie, code_postal, code_insee, nom_commune, code_insee_ancienne_commune, nom_ancienne_commune, x, y, lon, lat, type_position, alias, nom_ld, libelle_acheminement, nom_afnor, source_position, source_nom_voie, certification_commune, cad_parcelles, source_file), gi AS (SELECT count(*) AS n FROM address_rows GROUP BY id)
SELECT 'all_columns' AS key_set, sum(n) AS total_rows, count(*) AS distinct_keys, sum(n) - count(*) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_repeated_groups FROM g
UNION ALL SELECT 'id', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM gi
