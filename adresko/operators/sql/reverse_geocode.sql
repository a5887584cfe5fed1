, points AS (SELECT DISTINCT lon, lat FROM staged_changes WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT p.lon, p.lat, a.id, 2 * 6371000 * asin(sqrt(least(1.0, sin(radians(a.lat - p.lat) / 2) ** 2
    + cos(radians(p.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - p.lon) / 2) ** 2))) AS d
  FROM points p JOIN adresse a ON a.lon BETWEEN -180 AND 180 AND a.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01),
nearest AS (SELECT lon, lat, min(d) AS distance_m FROM pairs GROUP BY lon, lat HAVING min(d) <= 1000),
answers AS (SELECT n.lon, n.lat, min(p.id) AS id, min(n.distance_m) AS distance_m FROM nearest n JOIN pairs p USING (lon, lat) WHERE p.d <= n.distance_m + 0.01 GROUP BY ALL)
SELECT c.change_seq, c.lon, c.lat, a.id, a.distance_m FROM staged_changes c LEFT JOIN answers a USING (lon, lat)
WHERE c.lon BETWEEN -180 AND 180 AND c.lat BETWEEN -90 AND 90
