-- Variant list rows failing a check, with the sorted names of the failed checks.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
checked AS (
  SELECT v.block, v.chrom, v.pos, v.variant_id, v.ref, v.alt, v.filter,
         list_filter([
           CASE WHEN NOT (regexp_full_match(v.ref, '[ACGT]+') AND regexp_full_match(v.alt, '[ACGT]+'))
                THEN 'bad_alleles' END,
           CASE WHEN v.variant_id IS NULL
                  OR v.variant_id <> v.chrom || '_' || CAST(v.pos AS VARCHAR) || '_' || v.ref || '_' || v.alt
                THEN 'bad_id' END,
           CASE WHEN c.block IS NOT NULL AND (v.pos <= c.start OR v.pos > c."end")
                THEN 'outside_block' END,
           CASE WHEN c.block IS NULL THEN 'uncatalogued_block' END,
           CASE WHEN c.block IS NOT NULL AND v.chrom <> c.chr THEN 'wrong_chromosome' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM variant_lists v LEFT JOIN cat c ON v.block = c.block)
SELECT * FROM checked WHERE len(reasons) > 0
