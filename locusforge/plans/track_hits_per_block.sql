-- Per block with rows and catalogued track: rows overlapped and overlaps summed.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
t AS (SELECT * FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start),
r AS (SELECT v.block, v.chrom, v.pos, row_number() OVER () AS rid
      FROM variant_lists v JOIN cat c ON v.block = c.block),
per_row AS (SELECT r.block, r.rid, t.track, count(*) AS n FROM r
            JOIN t ON t.chrom = r.chrom AND t.start < r.pos AND t."end" > r.pos - 1
            GROUP BY r.block, r.rid, t.track),
agg AS (SELECT block, track, count(*) AS n_rows, sum(n) AS n_overlaps FROM per_row
        GROUP BY block, track),
grid AS (SELECT b.block, k.track FROM (SELECT DISTINCT block FROM r) b CROSS JOIN track_catalog k)
SELECT g.block, g.track, coalesce(a.n_rows, 0) AS n_rows, coalesce(a.n_overlaps, 0) AS n_overlaps
FROM grid g LEFT JOIN agg a ON a.block = g.block AND a.track = g.track
