SELECT id, x, y, px, py, distance_m FROM (
  SELECT id, x, y, px, py, CASE WHEN isfinite(px) AND isfinite(py) THEN sqrt((x - px) ** 2 + (y - py) ** 2) END AS distance_m FROM (
    SELECT id, x, y,
      700000 + 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(lat))))) * sin(0.725607765053267 * radians(lon - 3)) AS px,
      12655612.049876 - 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(lat))))) * cos(0.725607765053267 * radians(lon - 3)) AS py
    FROM staged WHERE CASE WHEN lon IS NULL OR lat IS NULL THEN 'gps_missing' WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 THEN 'gps_out_of_range' END IS NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT starts_with(coalesce(code_departement, ''), '97')))
WHERE distance_m IS NULL OR distance_m > 1
