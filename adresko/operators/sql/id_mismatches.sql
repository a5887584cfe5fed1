SELECT id, code_insee, numero, reason FROM (
  SELECT *, CASE WHEN NOT regexp_matches(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$') THEN 'unparsed'
    WHEN code_insee IS NOT NULL AND regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 1) <> code_insee THEN 'commune'
    WHEN numero IS NOT NULL AND CAST(regexp_extract(id, '^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?$', 3) AS INTEGER) <> numero THEN 'numero' END AS reason
  FROM staged WHERE id IS NOT NULL) WHERE reason IS NOT NULL
