-- Recorded outputs of uncatalogued blocks or superseded by a later write.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
latest AS (SELECT block, max(written_at) AS latest FROM block_outputs GROUP BY block)
SELECT o.block, o.path, o.written_at,
       CASE WHEN c.block IS NULL THEN 'uncatalogued' ELSE 'superseded' END AS reason
FROM block_outputs o
LEFT JOIN cat c ON c.block = o.block
JOIN latest l ON l.block = o.block
WHERE c.block IS NULL OR o.written_at < l.latest
