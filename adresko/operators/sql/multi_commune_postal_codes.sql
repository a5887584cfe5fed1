SELECT r.code_postal, r.code_insee, r.nom_commune, count(*) OVER (PARTITION BY r.code_postal) AS communes,
  (SELECT count(*) FROM flat f WHERE f.code_insee = r.code_insee AND f.code_postal = r.code_postal) AS addresses
FROM (SELECT DISTINCT code_postal, code_insee, nom_commune FROM postal_ref) r
QUALIFY count(*) OVER (PARTITION BY r.code_postal) >= 2
