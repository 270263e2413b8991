-- Catalogued blocks whose identifier is the block of no variant list row.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks)
SELECT c.block, c.chr, c.start, c."end" FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM variant_lists v WHERE v.block = c.block)
