-- Rsids mapping to several variant ids, and how many of those ids are listed.
WITH p AS (SELECT DISTINCT RSID, ID FROM rsid_map WHERE ID IS NOT NULL),
ids AS (SELECT DISTINCT variant_id FROM variant_lists WHERE variant_id IS NOT NULL)
SELECT p.RSID, count(*) AS n_ids, count(ids.variant_id) AS n_listed
FROM p LEFT JOIN ids ON ids.variant_id = p.ID
GROUP BY p.RSID HAVING count(*) >= 2
