SELECT numero, nom_voie, code_postal, nom_commune, NULL::VARCHAR AS rep, count(*) AS row_count,
  coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []::VARCHAR[]) AS ids
FROM staged GROUP BY numero, nom_voie, code_postal, nom_commune HAVING count(*) > 1
