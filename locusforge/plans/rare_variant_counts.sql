-- Rare and frequency-less distinct variants per block and population.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
rows AS (SELECT v.block, c.chr, v.variant_id FROM variant_lists v JOIN cat c ON v.block = c.block),
pairs AS (SELECT DISTINCT block, chr, variant_id FROM rows WHERE variant_id IS NOT NULL),
vals AS (SELECT p.block, p.variant_id, max(CASE WHEN isnan(f.AF_AFR) THEN NULL ELSE f.AF_AFR END) AS v_AFR, max(CASE WHEN isnan(f.AF_AMR) THEN NULL ELSE f.AF_AMR END) AS v_AMR, max(CASE WHEN isnan(f.AF_EAS) THEN NULL ELSE f.AF_EAS END) AS v_EAS, max(CASE WHEN isnan(f.AF_EUR) THEN NULL ELSE f.AF_EUR END) AS v_EUR, max(CASE WHEN isnan(f.AF_SAS) THEN NULL ELSE f.AF_SAS END) AS v_SAS
         FROM pairs p LEFT JOIN allele_freqs f ON f.variant_id = p.variant_id AND f.chrom = p.chr
         GROUP BY p.block, p.variant_id),
counts AS (
  SELECT block, 'AFR' AS population, count(*) FILTER (WHERE v_AFR < 0.01) AS n_rare, count(*) FILTER (WHERE v_AFR IS NULL) AS n_missing FROM vals GROUP BY block
  UNION ALL SELECT block, 'AMR' AS population, count(*) FILTER (WHERE v_AMR < 0.01) AS n_rare, count(*) FILTER (WHERE v_AMR IS NULL) AS n_missing FROM vals GROUP BY block
  UNION ALL SELECT block, 'EAS' AS population, count(*) FILTER (WHERE v_EAS < 0.01) AS n_rare, count(*) FILTER (WHERE v_EAS IS NULL) AS n_missing FROM vals GROUP BY block
  UNION ALL SELECT block, 'EUR' AS population, count(*) FILTER (WHERE v_EUR < 0.01) AS n_rare, count(*) FILTER (WHERE v_EUR IS NULL) AS n_missing FROM vals GROUP BY block
  UNION ALL SELECT block, 'SAS' AS population, count(*) FILTER (WHERE v_SAS < 0.01) AS n_rare, count(*) FILTER (WHERE v_SAS IS NULL) AS n_missing FROM vals GROUP BY block),
grid AS (SELECT b.block, u.population
         FROM (SELECT DISTINCT block FROM rows) b
         CROSS JOIN (SELECT unnest(['AFR', 'AMR', 'EAS', 'EUR', 'SAS']) AS population) u)
SELECT g.block, g.population, coalesce(c.n_rare, 0) AS n_rare, coalesce(c.n_missing, 0) AS n_missing
FROM grid g LEFT JOIN counts c ON c.block = g.block AND c.population = g.population
