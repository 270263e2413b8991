-- Listed variant rows with the four evidence flags, false where missing.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
p AS (SELECT m.ID, e.ChIP, e.Chromatin_accessibility, e.QTL, e.PWM
      FROM regulome_evidence e JOIN rsid_map m ON m.RSID = e.rsid)
SELECT v.block, v.chrom, v.pos, v.variant_id, v.ref, v.alt,
       coalesce(p.ChIP, false) AS ChIP,
       coalesce(p.Chromatin_accessibility, false) AS Chromatin_accessibility,
       coalesce(p.QTL, false) AS QTL, coalesce(p.PWM, false) AS PWM
FROM variant_lists v JOIN cat c ON v.block = c.block
LEFT JOIN p ON p.ID = v.variant_id
