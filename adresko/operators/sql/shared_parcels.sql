SELECT l.id_parcelle, count(*) AS address_count, list_sort(list(l.id)) AS ids, count(DISTINCT a.code_insee) AS communes
FROM parcel_links l LEFT JOIN adresse a USING (id) GROUP BY l.id_parcelle HAVING count(*) >= 2
