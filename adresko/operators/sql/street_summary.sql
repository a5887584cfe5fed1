SELECT f.id_voie, max(f.code_insee) AS code_insee, max(f.nom_voie) AS nom_voie, max(f.type_voie) AS type_voie, count(*) AS addresses,
  min(f.numero) AS min_numero, max(f.numero) AS max_numero,
  coalesce(max(p.parcels), 0) AS parcels,
  count(*) FILTER (WHERE f.lon IS NOT NULL AND f.lat IS NOT NULL) AS geolocated
FROM flat f LEFT JOIN (SELECT id_voie, count(DISTINCT p) AS parcels FROM (SELECT id_voie, unnest(cad_parcelles) AS p FROM flat WHERE id_voie IS NOT NULL) GROUP BY id_voie) p USING (id_voie)
WHERE f.id_voie IS NOT NULL GROUP BY f.id_voie
