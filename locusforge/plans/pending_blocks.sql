-- Catalogued blocks without a complete recorded write.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
w AS (SELECT block, max(written_at) AS last_written_at, bool_or(complete) AS done
      FROM block_outputs GROUP BY block)
SELECT c.block, CASE WHEN w.block IS NULL THEN 'missing' ELSE 'incomplete' END AS reason,
       w.last_written_at
FROM cat c LEFT JOIN w ON w.block = c.block
WHERE w.done IS NULL OR NOT w.done
