-- Elements at the smallest distance from each variant site, ties included.
WITH s AS (SELECT DISTINCT chrom, pos FROM variant_lists),
e AS (SELECT DISTINCT chrom, start, "end", cCRE_label FROM ccre_elements WHERE "end" > start)
SELECT s.chrom, s.pos, e.start, e."end", e.cCRE_label,
       greatest(e.start + 1 - s.pos, s.pos - e."end", 0) AS distance
FROM s JOIN e ON e.chrom = s.chrom
WHERE s.pos IS NOT NULL
QUALIFY distance = min(distance) OVER (PARTITION BY s.chrom, s.pos)
