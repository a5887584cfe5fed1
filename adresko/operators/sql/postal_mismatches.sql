SELECT s.id, s.code_insee, s.nom_commune, s.code_postal FROM staged s WHERE s.code_postal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM postal_ref r WHERE r.code_insee = s.code_insee AND r.code_postal = s.code_postal)
