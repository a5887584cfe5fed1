-- Distinct staged changes with the validation reasons and verdict.
validated_changes AS (
  SELECT *, len(reasons) = 0 AS accepted FROM (
    SELECT s.*, list_filter([
      CASE WHEN s.id IS NULL THEN 'missing_id' END,
      CASE WHEN s.code_insee IS NULL THEN 'missing_code_insee' END,
      CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END,
      CASE WHEN (CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END) IS NULL AND b.code_departement IS NOT NULL
        AND (s.lon < b.min_lon OR s.lon > b.max_lon OR s.lat < b.min_lat OR s.lat > b.max_lat) THEN 'outside_department' END,
      CASE WHEN s.code_postal IS NULL THEN 'postal_missing' END,
      CASE WHEN s.code_postal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM postal_ref r WHERE r.code_insee = s.code_insee AND r.code_postal = s.code_postal) THEN 'postal_mismatch' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM staged_changes s LEFT JOIN department_boxes b ON b.code_departement = s.code_departement))
