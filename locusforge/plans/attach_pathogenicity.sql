-- Listed variant rows with their pathogenicity scores, 0 where missing.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
p AS (SELECT chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id, am_pathogenicity FROM missense_scores)
SELECT v.block, v.chrom, v.pos, v.variant_id, v.ref, v.alt,
       coalesce(p.am_pathogenicity, 0.0) AS am_pathogenicity
FROM variant_lists v JOIN cat c ON v.block = c.block
LEFT JOIN p ON p.variant_id = v.variant_id
