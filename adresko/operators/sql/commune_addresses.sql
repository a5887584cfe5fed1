, target AS (SELECT code_insee FROM flat GROUP BY code_insee ORDER BY count(*) DESC, code_insee LIMIT 1)
SELECT row_number() OVER (ORDER BY numero ASC NULLS LAST, rep ASC NULLS FIRST, nom_voie ASC NULLS LAST, id ASC NULLS LAST) AS position,
  id, numero, rep, nom_voie, code_postal
FROM flat WHERE code_insee = (SELECT code_insee FROM target)
