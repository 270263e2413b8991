-- Listed variant rows with frequencies of the block's chromosome, 1e-7 where missing.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks)
SELECT v.block, v.chrom, v.pos, v.variant_id, v.ref, v.alt, coalesce(CAST(f.AF_AFR AS FLOAT), CAST(1e-7 AS FLOAT)) AS AF_AFR, coalesce(CAST(f.AF_AMR AS FLOAT), CAST(1e-7 AS FLOAT)) AS AF_AMR, coalesce(CAST(f.AF_EAS AS FLOAT), CAST(1e-7 AS FLOAT)) AS AF_EAS, coalesce(CAST(f.AF_EUR AS FLOAT), CAST(1e-7 AS FLOAT)) AS AF_EUR, coalesce(CAST(f.AF_SAS AS FLOAT), CAST(1e-7 AS FLOAT)) AS AF_SAS
FROM variant_lists v JOIN cat c ON v.block = c.block
LEFT JOIN allele_freqs f ON f.variant_id = v.variant_id AND f.chrom = c.chr
