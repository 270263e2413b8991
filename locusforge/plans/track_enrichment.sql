-- Share of in-genome variant sites against share of genome bases, per catalogued track.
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
  FROM grouped GROUP BY track, chrom, grp),
gb AS (SELECT chr AS chrom, start, "end" FROM ld_blocks),
greach AS (SELECT *, max("end") OVER (PARTITION BY chrom ORDER BY start, "end"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
           FROM gb),
ggrp AS (SELECT *, sum(CASE WHEN reach IS NULL OR start > reach THEN 1 ELSE 0 END)
                   OVER (PARTITION BY chrom ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS grp
         FROM greach),
genome AS (SELECT chrom, min(start) AS start, max("end") AS "end" FROM ggrp GROUP BY chrom, grp),
sites AS (SELECT DISTINCT v.chrom, v.pos FROM variant_lists v
          JOIN genome g ON g.chrom = v.chrom AND g.start <= v.pos - 1 AND v.pos - 1 < g."end"),
hits AS (SELECT track, count(*) AS hit_sites FROM (
           SELECT DISTINCT t.track, s.chrom, s.pos FROM sites s
           JOIN t ON t.chrom = s.chrom AND t.start < s.pos AND t."end" > s.pos - 1)
         GROUP BY track),
inside AS (SELECT m.track, sum(least(m."end", g."end") - greatest(m.start, g.start)) AS bases
           FROM merged m JOIN genome g
             ON g.chrom = m.chrom AND m.start < g."end" AND g.start < m."end"
           GROUP BY m.track),
tot AS (SELECT (SELECT count(*) FROM sites) AS n_sites,
               (SELECT sum("end" - start) FROM genome) AS genome_bases),
f AS (SELECT k.track,
             CAST(coalesce(h.hit_sites, 0) AS DOUBLE) / nullif(tot.n_sites, 0) AS site_fraction,
             CAST(coalesce(i.bases, 0) AS DOUBLE) / nullif(tot.genome_bases, 0) AS base_fraction
      FROM track_catalog k CROSS JOIN tot
      LEFT JOIN hits h ON h.track = k.track LEFT JOIN inside i ON i.track = k.track)
SELECT track, site_fraction, base_fraction, site_fraction / nullif(base_fraction, 0) AS enrichment
FROM f
