SELECT DISTINCT * FROM (
SELECT 'commune' AS table_name, 'null_key' AS rule, coalesce(CAST(code_insee AS VARCHAR), '') AS key_value FROM communes WHERE code_insee IS NULL
UNION ALL SELECT 'commune', 'repeated_key', coalesce(CAST(code_insee AS VARCHAR), '') FROM communes GROUP BY code_insee HAVING count(*) > 1
UNION ALL SELECT 'ancienne_commune' AS table_name, 'null_key' AS rule, coalesce(CAST(code_insee AS VARCHAR), '') || '|' || coalesce(CAST(code_insee_ancienne_commune AS VARCHAR), '') AS key_value FROM former_communes WHERE code_insee IS NULL OR code_insee_ancienne_commune IS NULL
UNION ALL SELECT 'ancienne_commune', 'repeated_key', coalesce(CAST(code_insee AS VARCHAR), '') || '|' || coalesce(CAST(code_insee_ancienne_commune AS VARCHAR), '') FROM former_communes GROUP BY code_insee, code_insee_ancienne_commune HAVING count(*) > 1
UNION ALL SELECT 'commune_code_postal' AS table_name, 'null_key' AS rule, coalesce(CAST(code_insee AS VARCHAR), '') || '|' || coalesce(CAST(code_postal AS VARCHAR), '') AS key_value FROM postal_links WHERE code_insee IS NULL OR code_postal IS NULL
UNION ALL SELECT 'commune_code_postal', 'repeated_key', coalesce(CAST(code_insee AS VARCHAR), '') || '|' || coalesce(CAST(code_postal AS VARCHAR), '') FROM postal_links GROUP BY code_insee, code_postal HAVING count(*) > 1
UNION ALL SELECT 'voie' AS table_name, 'null_key' AS rule, coalesce(CAST(id_voie AS VARCHAR), '') AS key_value FROM streets WHERE id_voie IS NULL
UNION ALL SELECT 'voie', 'repeated_key', coalesce(CAST(id_voie AS VARCHAR), '') FROM streets GROUP BY id_voie HAVING count(*) > 1
UNION ALL SELECT 'adresse' AS table_name, 'null_key' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key_value FROM adresse WHERE id IS NULL
UNION ALL SELECT 'adresse', 'repeated_key', coalesce(CAST(id AS VARCHAR), '') FROM adresse GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'adresse_parcelle' AS table_name, 'null_key' AS rule, coalesce(CAST(id AS VARCHAR), '') || '|' || coalesce(CAST(id_parcelle AS VARCHAR), '') AS key_value FROM parcel_links WHERE id IS NULL OR id_parcelle IS NULL
UNION ALL SELECT 'adresse_parcelle', 'repeated_key', coalesce(CAST(id AS VARCHAR), '') || '|' || coalesce(CAST(id_parcelle AS VARCHAR), '') FROM parcel_links GROUP BY id, id_parcelle HAVING count(*) > 1
UNION ALL SELECT 'ancienne_commune', 'orphan_commune', coalesce(CAST(x.code_insee AS VARCHAR), '') || '|' || coalesce(CAST(x.code_insee_ancienne_commune AS VARCHAR), '') FROM former_communes x WHERE x.code_insee IS NOT NULL AND x.code_insee NOT IN (SELECT code_insee FROM communes WHERE code_insee IS NOT NULL)
UNION ALL SELECT 'commune_code_postal', 'orphan_commune', coalesce(CAST(x.code_insee AS VARCHAR), '') || '|' || coalesce(CAST(x.code_postal AS VARCHAR), '') FROM postal_links x WHERE x.code_insee IS NOT NULL AND x.code_insee NOT IN (SELECT code_insee FROM communes WHERE code_insee IS NOT NULL)
UNION ALL SELECT 'voie', 'orphan_commune', coalesce(CAST(x.id_voie AS VARCHAR), '') FROM streets x WHERE x.code_insee IS NOT NULL AND x.code_insee NOT IN (SELECT code_insee FROM communes WHERE code_insee IS NOT NULL)
UNION ALL SELECT 'adresse', 'orphan_commune', coalesce(CAST(x.id AS VARCHAR), '') FROM adresse x WHERE x.code_insee IS NOT NULL AND x.code_insee NOT IN (SELECT code_insee FROM communes WHERE code_insee IS NOT NULL)
UNION ALL SELECT 'adresse', 'orphan_street', coalesce(x.id, '') FROM adresse x WHERE x.id_voie IS NOT NULL AND x.id_voie NOT IN (SELECT id_voie FROM streets WHERE id_voie IS NOT NULL)
UNION ALL SELECT 'adresse', 'orphan_postal_pair', coalesce(x.id, '') FROM adresse x WHERE x.code_postal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM postal_links p WHERE p.code_insee = x.code_insee AND p.code_postal = x.code_postal)
UNION ALL SELECT 'adresse', 'orphan_former_commune', coalesce(x.id, '') FROM adresse x WHERE x.code_insee_ancienne_commune IS NOT NULL AND NOT EXISTS (SELECT 1 FROM former_communes f WHERE f.code_insee = x.code_insee AND f.code_insee_ancienne_commune = x.code_insee_ancienne_commune)
UNION ALL SELECT 'adresse_parcelle', 'orphan_address', coalesce(CAST(x.id AS VARCHAR), '') || '|' || coalesce(CAST(x.id_parcelle AS VARCHAR), '') FROM parcel_links x WHERE x.id NOT IN (SELECT id FROM adresse)
UNION ALL SELECT 'adresse', 'street_commune_differs', coalesce(x.id, '') FROM adresse x JOIN streets s ON s.id_voie = x.id_voie WHERE x.code_insee IS DISTINCT FROM s.code_insee)
