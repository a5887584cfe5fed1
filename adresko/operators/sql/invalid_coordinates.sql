SELECT id, code_insee, code_departement, lon, lat, CASE WHEN lon IS NULL OR lat IS NULL THEN 'gps_missing' WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 THEN 'gps_out_of_range' END AS reason FROM staged WHERE CASE WHEN lon IS NULL OR lat IS NULL THEN 'gps_missing' WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 THEN 'gps_out_of_range' END IS NOT NULL
