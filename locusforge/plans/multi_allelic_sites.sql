-- Sites listed with two or more distinct alternative alleles.
SELECT chrom, pos, count(DISTINCT alt) AS n_alleles, list_sort(list(DISTINCT alt)) AS alts,
       count(DISTINCT block) AS n_blocks
FROM variant_lists GROUP BY chrom, pos HAVING count(DISTINCT alt) >= 2
