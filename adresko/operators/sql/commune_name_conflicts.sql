SELECT code_insee, count(*) AS spellings, arg_min(nom_commune, (-n, nom_commune)) AS chosen, list_sort(list(nom_commune)) AS variants,
  CAST(sum(n) - max(n) AS BIGINT) AS rows_not_chosen
FROM (SELECT code_insee, nom_commune, count(*) AS n FROM staged WHERE code_insee IS NOT NULL AND nom_commune IS NOT NULL GROUP BY ALL)
GROUP BY code_insee HAVING count(*) >= 2
