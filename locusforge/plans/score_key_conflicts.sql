-- Variant ids with two or more distinct non-null scores.
WITH p AS (SELECT chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id, am_pathogenicity FROM missense_scores)
SELECT variant_id, count(*) AS n_rows, min(am_pathogenicity) AS min_score,
       max(am_pathogenicity) AS max_score
FROM p WHERE variant_id IS NOT NULL
GROUP BY variant_id HAVING count(DISTINCT am_pathogenicity) >= 2
