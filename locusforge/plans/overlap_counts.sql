-- Valid intervals of each track holding each distinct variant site.
WITH s AS (SELECT DISTINCT chrom, pos FROM variant_lists),
t AS (SELECT * FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start)
SELECT s.chrom, s.pos, t.track, count(*) AS n
FROM s JOIN t ON t.chrom = s.chrom AND t.start < s.pos AND t."end" > s.pos - 1
GROUP BY s.chrom, s.pos, t.track
