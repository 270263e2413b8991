-- Chromosome and span of each catalogued block's listed variants.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks)
SELECT v.block, c.chr AS chrom, min(v.pos) - 1 AS min_start, max(v.pos) AS max_end,
       count(*) AS n_rows
FROM variant_lists v JOIN cat c ON v.block = c.block
GROUP BY v.block, c.chr
