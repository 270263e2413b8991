-- Valid intervals, covered bases and overlapped variant rows per catalogued track.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks), t AS (SELECT track, chrom, start, "end" FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start),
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
  FROM grouped GROUP BY track, chrom, grp),
n AS (SELECT track, count(*) AS n_intervals FROM t GROUP BY track),
cov AS (SELECT track, sum("end" - start) AS covered_bases FROM merged GROUP BY track),
r AS (SELECT v.chrom, v.pos, row_number() OVER () AS rid
      FROM variant_lists v JOIN cat c ON v.block = c.block),
hit AS (SELECT track, count(*) AS n_variant_rows FROM (
          SELECT DISTINCT r.rid, t.track FROM r
          JOIN t ON t.chrom = r.chrom AND t.start < r.pos AND t."end" > r.pos - 1)
        GROUP BY track)
SELECT k.track, coalesce(n.n_intervals, 0) AS n_intervals,
       coalesce(cov.covered_bases, 0) AS covered_bases,
       coalesce(hit.n_variant_rows, 0) AS n_variant_rows
FROM track_catalog k LEFT JOIN n ON n.track = k.track LEFT JOIN cov ON cov.track = k.track
LEFT JOIN hit ON hit.track = k.track
