, dup_groups AS (
  SELECT numero, nom_voie, code_postal, nom_commune FROM staged GROUP BY numero, nom_voie, code_postal, nom_commune HAVING count(*) > 1),
anomaly_rows AS (
  SELECT s.id, s.code_insee, s.code_departement, [
    CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END,
    CASE WHEN (CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END) IS NULL AND b.code_departement IS NOT NULL
      AND (s.lon < b.min_lon OR s.lon > b.max_lon OR s.lat < b.min_lat OR s.lat > b.max_lat) THEN 'outside_department' END,
    CASE WHEN NOT regexp_matches(s.id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN 'id_unparsed'
      WHEN s.code_insee IS NOT NULL AND regexp_extract(s.id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 1) <> s.code_insee THEN 'id_commune'
      WHEN s.numero IS NOT NULL AND CAST(regexp_extract(s.id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 3) AS INTEGER) <> s.numero THEN 'id_numero' END,
    CASE WHEN (CASE WHEN s.lon IS NULL OR s.lat IS NULL THEN 'gps_missing' WHEN s.lon < -180 OR s.lon > 180 OR s.lat < -90 OR s.lat > 90 THEN 'gps_out_of_range' END) IS NULL AND s.x IS NOT NULL AND s.y IS NOT NULL AND NOT starts_with(coalesce(s.code_departement, ''), '97')
      AND (NOT (isfinite((700000 + 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(s.lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(s.lat))))) * sin(0.725607765053267 * radians(s.lon - 3)))) AND isfinite((12655612.049876 - 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(s.lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(s.lat))))) * cos(0.725607765053267 * radians(s.lon - 3))))) OR sqrt((s.x - (700000 + 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(s.lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(s.lat))))) * sin(0.725607765053267 * radians(s.lon - 3)))) ** 2 + (s.y - (12655612.049876 - 11754255.426096 * exp(-0.725607765053267 * (atanh(sin(radians(s.lat))) - 0.0818191910428158 * atanh(0.0818191910428158 * sin(radians(s.lat))))) * cos(0.725607765053267 * radians(s.lon - 3)))) ** 2) > 1) THEN 'projection' END,
    CASE WHEN s.nom_voie IS NOT NULL AND s.nom_afnor IS NOT NULL AND trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(s.nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) <> trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(s.nom_afnor, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) THEN 'label' END,
    CASE WHEN s.code_postal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM postal_ref r WHERE r.code_insee = s.code_insee AND r.code_postal = s.code_postal) THEN 'postal_mismatch' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup_groups g WHERE g.numero IS NOT DISTINCT FROM s.numero AND g.nom_voie IS NOT DISTINCT FROM s.nom_voie
      AND g.code_postal IS NOT DISTINCT FROM s.code_postal AND g.nom_commune IS NOT DISTINCT FROM s.nom_commune) THEN 'duplicate' END,
    CASE WHEN s.numero IS NULL OR s.nom_voie IS NULL OR s.code_postal IS NULL OR s.nom_commune IS NULL THEN 'incomplete' END
  ] AS reasons
  FROM staged s LEFT JOIN department_boxes b ON b.code_departement = s.code_departement
  WHERE s.id IS NOT NULL),
anomalies AS (
  SELECT id, reason, min(code_insee) AS code_insee, min(code_departement) AS code_departement
  FROM (SELECT id, code_insee, code_departement, unnest(reasons) AS reason FROM anomaly_rows)
  WHERE reason IS NOT NULL GROUP BY id, reason)
SELECT * FROM anomalies
