-- Rows, distinct rows and exact repeats per block of the variant lists.
SELECT block, sum(n) AS n_rows, count(*) AS n_distinct_rows, sum(n) - count(*) AS n_repeated
FROM (SELECT block, chrom, pos, variant_id, ref, alt, filter, count(*) AS n
      FROM variant_lists GROUP BY block, chrom, pos, variant_id, ref, alt, filter)
GROUP BY block
