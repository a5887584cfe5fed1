SELECT id, code_insee, list_filter([CASE WHEN numero IS NULL THEN 'numero' END, CASE WHEN nom_voie IS NULL THEN 'nom_voie' END,
  CASE WHEN code_postal IS NULL THEN 'code_postal' END, CASE WHEN nom_commune IS NULL THEN 'nom_commune' END], lambda f: f IS NOT NULL) AS missing
FROM flat WHERE numero IS NULL OR nom_voie IS NULL OR code_postal IS NULL OR nom_commune IS NULL
