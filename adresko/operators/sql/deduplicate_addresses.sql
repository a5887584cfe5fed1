SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY numero, rep, nom_voie, code_postal, nom_commune ORDER BY CASE WHEN certification_commune THEN 0 WHEN NOT certification_commune THEN 1 ELSE 2 END, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 0 ELSE 1 END, id ASC NULLS LAST, id ASC NULLS FIRST, id_fantoir ASC NULLS FIRST, numero ASC NULLS FIRST, rep ASC NULLS FIRST, nom_voie ASC NULLS FIRST, code_postal ASC NULLS FIRST, code_insee ASC NULLS FIRST, nom_commune ASC NULLS FIRST, code_insee_ancienne_commune ASC NULLS FIRST, nom_ancienne_commune ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST, lon ASC NULLS FIRST, lat ASC NULLS FIRST, type_position ASC NULLS FIRST, alias ASC NULLS FIRST, nom_ld ASC NULLS FIRST, libelle_acheminement ASC NULLS FIRST, nom_afnor ASC NULLS FIRST, source_position ASC NULLS FIRST, source_nom_voie ASC NULLS FIRST, certification_commune ASC NULLS FIRST, cad_parcelles ASC NULLS FIRST) AS r
  FROM staged WHERE numero IS NOT NULL AND nom_voie IS NOT NULL AND code_postal IS NOT NULL AND nom_commune IS NOT NULL) WHERE r = 1
UNION ALL SELECT * FROM staged WHERE NOT (numero IS NOT NULL AND nom_voie IS NOT NULL AND code_postal IS NOT NULL AND nom_commune IS NOT NULL)
