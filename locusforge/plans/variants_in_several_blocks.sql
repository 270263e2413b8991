-- Variant ids listed under two or more blocks.
SELECT variant_id, count(DISTINCT block) AS n_blocks, list_sort(list(DISTINCT block)) AS blocks
FROM variant_lists WHERE variant_id IS NOT NULL
GROUP BY variant_id HAVING count(DISTINCT block) >= 2
