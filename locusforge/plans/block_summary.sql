-- Rows, distinct variants, sites, multi-allelic sites and misplaced rows per block.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
v AS (SELECT v.*, c.chr, c.start AS bs, c."end" AS be
      FROM variant_lists v JOIN cat c ON v.block = c.block),
tot AS (
  SELECT block, count(*) AS n_rows, count(DISTINCT variant_id) AS n_variants,
         count(DISTINCT pos) AS n_sites,
         sum(CASE WHEN chrom <> chr OR pos <= bs OR pos > be THEN 1 ELSE 0 END) AS n_misplaced
  FROM v GROUP BY block),
multi AS (
  SELECT block, count(*) AS n_multi_allelic FROM (
    SELECT block, pos FROM v GROUP BY block, pos HAVING count(DISTINCT alt) >= 2)
  GROUP BY block)
SELECT c.block, coalesce(n_rows, 0) AS n_rows, coalesce(n_variants, 0) AS n_variants,
       coalesce(n_sites, 0) AS n_sites, coalesce(n_multi_allelic, 0) AS n_multi_allelic,
       coalesce(n_misplaced, 0) AS n_misplaced
FROM cat c LEFT JOIN tot ON tot.block = c.block LEFT JOIN multi ON multi.block = c.block
