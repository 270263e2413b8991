-- Every catalogued block with its chr_start_end identifier.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks)
SELECT block, chr, start, "end" FROM cat
