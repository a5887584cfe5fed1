SELECT code_postal, count(*) AS address_count, count(DISTINCT code_insee) AS communes FROM staged WHERE code_postal IS NOT NULL GROUP BY code_postal HAVING count(*) > 10000
