-- Distinct variant sites overlapped by both tracks of each pair.
WITH s AS (SELECT DISTINCT chrom, pos FROM variant_lists),
t AS (SELECT * FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start),
o AS (SELECT DISTINCT s.chrom, s.pos, t.track FROM s
      JOIN t ON t.chrom = s.chrom AND t.start < s.pos AND t."end" > s.pos - 1)
SELECT a.track AS track_a, b.track AS track_b, count(*) AS n_sites
FROM o a JOIN o b ON a.chrom = b.chrom AND a.pos = b.pos AND a.track < b.track
GROUP BY a.track, b.track
