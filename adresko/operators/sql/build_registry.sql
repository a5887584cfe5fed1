SELECT 'commune' AS table_name, count(*) AS row_count FROM communes
UNION ALL SELECT 'ancienne_commune', count(*) FROM former_communes
UNION ALL SELECT 'commune_code_postal', count(*) FROM postal_links
UNION ALL SELECT 'voie', count(*) FROM streets
UNION ALL SELECT 'adresse', count(*) FROM adresse
UNION ALL SELECT 'adresse_parcelle', count(*) FROM parcel_links
UNION ALL SELECT 'rejects', count(*) FROM staged WHERE id IS NULL OR code_insee IS NULL
