, pairs AS (SELECT code_insee, code_postal, count(*) AS pair_rows FROM staged WHERE code_insee IS NOT NULL AND code_postal IS NOT NULL GROUP BY ALL),
scored AS (SELECT *, sum(pair_rows) OVER (PARTITION BY code_insee) AS commune_rows, max(pair_rows) OVER (PARTITION BY code_insee) AS top_rows FROM pairs)
SELECT s.id, s.code_insee, s.code_postal, p.pair_rows, p.commune_rows, p.pair_rows / p.commune_rows AS share
FROM staged s JOIN scored p ON p.code_insee = s.code_insee AND p.code_postal = s.code_postal
WHERE p.pair_rows / p.commune_rows < 0.05 AND p.pair_rows < p.top_rows
