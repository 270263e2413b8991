-- Track intervals that cannot be counted or lie on unknown chromosomes.
SELECT * FROM (
  SELECT track, chrom, start, "end",
         CASE WHEN start IS NULL OR "end" IS NULL THEN 'null_coordinate'
              WHEN "end" <= start THEN 'empty_or_reversed'
              WHEN chrom NOT IN (SELECT chr FROM ld_blocks) THEN 'unknown_chromosome' END AS reason
  FROM track_intervals)
WHERE reason IS NOT NULL
