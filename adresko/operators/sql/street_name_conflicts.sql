SELECT id_voie, split_part(id_voie, '_', 1) AS code_insee, spellings, chosen, variants, rows_not_chosen FROM (SELECT id_voie, count(*) AS spellings, arg_min(nom_voie, (-n, nom_voie)) AS chosen, list_sort(list(nom_voie)) AS variants,
  CAST(sum(n) - max(n) AS BIGINT) AS rows_not_chosen
FROM (SELECT id_voie, nom_voie, count(*) AS n FROM staged WHERE id_voie IS NOT NULL AND nom_voie IS NOT NULL GROUP BY ALL)
GROUP BY id_voie HAVING count(*) >= 2)
