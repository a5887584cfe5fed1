SELECT id, regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') AS parsed,
  CASE WHEN regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 1) END AS commune,
  CASE WHEN regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 2) END AS street_code,
  CASE WHEN regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN CAST(regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 3) AS INTEGER) END AS number,
  CASE WHEN regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN nullif(regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 5), '') END AS suffix
FROM (SELECT DISTINCT id FROM address_rows WHERE id IS NOT NULL)
