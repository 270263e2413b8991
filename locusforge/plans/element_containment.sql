-- Element lines containing each distinct variant site.
WITH s AS (SELECT DISTINCT chrom, pos FROM variant_lists)
SELECT s.chrom, s.pos, e.start, e."end", e.accession1, e.cCRE_label
FROM s JOIN ccre_elements e ON e.chrom = s.chrom AND e.start <= s.pos - 1 AND e."end" >= s.pos
