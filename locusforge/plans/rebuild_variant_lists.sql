-- Every variant with clean alleles once, in each block that holds its position.
WITH v AS (SELECT chrom, pos, translate(ref, 'acgt', 'ACGT') AS ref, translate(alt, 'acgt', 'ACGT') AS alt
           FROM variant_lists)
SELECT DISTINCT b.chr || '_' || CAST(b.start AS VARCHAR) || '_' || CAST(b."end" AS VARCHAR) AS block,
       v.chrom, v.pos, v.chrom || '_' || CAST(v.pos AS VARCHAR) || '_' || v.ref || '_' || v.alt AS variant_id,
       v.ref, v.alt
FROM v JOIN ld_blocks b ON b.chr = v.chrom AND b.start < v.pos AND v.pos <= b."end"
WHERE regexp_full_match(v.ref, '[ACGT]+') AND regexp_full_match(v.alt, '[ACGT]+')
