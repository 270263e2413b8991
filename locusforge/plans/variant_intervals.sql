-- One-base intervals of every catalogued block's variant rows.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks)
SELECT v.block, v.chrom, v.pos - 1 AS start, v.pos AS "end", v.variant_id, v.ref, v.alt
FROM variant_lists v JOIN cat c ON v.block = c.block
