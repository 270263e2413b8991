-- Maximal merged intervals of each track's overlapping or touching valid intervals.
WITH t AS (SELECT track, chrom, start, "end" FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start),
reach AS (
  SELECT *, max("end") OVER (PARTITION BY track, chrom ORDER BY start, "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM t),
grouped AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY track, chrom ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS grp
  FROM reach),
merged AS (
  SELECT track, chrom, min(start) AS start, max("end") AS "end", count(*) AS n_merged
  FROM grouped GROUP BY track, chrom, grp)
SELECT track, chrom, start, "end", n_merged FROM merged
