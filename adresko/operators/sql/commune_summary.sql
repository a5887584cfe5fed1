SELECT code_insee, max(nom_commune) AS nom_commune, max(code_departement) AS code_departement, count(*) AS addresses,
  count(DISTINCT id_voie) AS streets, count(DISTINCT code_postal) AS postal_codes,
  avg(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 1.0 ELSE 0.0 END) AS geolocated_share,
  avg(CASE WHEN certification_commune THEN 1.0 ELSE 0.0 END) AS certified_share,
  avg(CASE WHEN numero IS NOT NULL AND nom_voie IS NOT NULL AND code_postal IS NOT NULL AND nom_commune IS NOT NULL THEN 1.0 ELSE 0.0 END) AS complete_share
FROM flat GROUP BY code_insee
