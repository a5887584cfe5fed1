SELECT s.id, s.code_insee, s.code_departement, s.lon, s.lat FROM staged s JOIN department_boxes b ON b.code_departement = s.code_departement WHERE CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END IS NULL AND (s.lon < b.min_lon OR s.lon > b.max_lon OR s.lat < b.min_lat OR s.lat > b.max_lat)
