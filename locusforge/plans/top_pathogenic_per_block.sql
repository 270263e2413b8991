-- The ten highest-scoring distinct variants of each catalogued block.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
ids AS (SELECT DISTINCT v.block, v.variant_id FROM variant_lists v JOIN cat c ON v.block = c.block
        WHERE v.variant_id IS NOT NULL),
best AS (SELECT chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id, max(am_pathogenicity) AS score FROM missense_scores
         WHERE chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt IS NOT NULL AND am_pathogenicity IS NOT NULL GROUP BY 1),
ranked AS (SELECT ids.block, ids.variant_id, best.score,
                  row_number() OVER (PARTITION BY ids.block
                                     ORDER BY best.score DESC, ids.variant_id) AS rk
           FROM ids JOIN best ON best.variant_id = ids.variant_id)
SELECT block, CAST(rk AS INTEGER) AS rank, variant_id, score AS am_pathogenicity
FROM ranked WHERE rk <= 10
