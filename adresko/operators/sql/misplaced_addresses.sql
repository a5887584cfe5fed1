, located AS (
  SELECT id, id_voie, code_insee, lon, lat, count(*) OVER s AS located_addresses, median(lon) OVER s AS mid_lon, median(lat) OVER s AS mid_lat
  FROM adresse WHERE id_voie IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 WINDOW s AS (PARTITION BY id_voie)),
measured AS (
  SELECT *, 2 * 6371000 * asin(sqrt(least(1.0, sin(radians(mid_lat - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(mid_lat)) * sin(radians(mid_lon - lon) / 2) ** 2))) AS distance_m
  FROM located WHERE located_addresses >= 3)
SELECT id, id_voie, code_insee, located_addresses, distance_m FROM measured WHERE distance_m > 2000
