, agg AS (SELECT code_departement, count(numero) AS f_numero, count(nom_voie) AS f_nom_voie, count(code_postal) AS f_code_postal, count(nom_commune) AS f_nom_commune,
  count(*) FILTER (WHERE numero IS NOT NULL AND nom_voie IS NOT NULL AND code_postal IS NOT NULL AND nom_commune IS NOT NULL) AS f_all, count(*) AS total FROM staged GROUP BY code_departement)
SELECT code_departement, 'numero' AS field, f_numero AS filled, total, f_numero / total AS share FROM agg UNION ALL SELECT code_departement, 'nom_voie' AS field, f_nom_voie AS filled, total, f_nom_voie / total AS share FROM agg UNION ALL SELECT code_departement, 'code_postal' AS field, f_code_postal AS filled, total, f_code_postal / total AS share FROM agg UNION ALL SELECT code_departement, 'nom_commune' AS field, f_nom_commune AS filled, total, f_nom_commune / total AS share FROM agg UNION ALL SELECT code_departement, 'all' AS field, f_all AS filled, total, f_all / total AS share FROM agg
