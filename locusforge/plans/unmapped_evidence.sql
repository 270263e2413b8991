-- Evidence rows whose rsid is null or absent from the identifier map.
SELECT * FROM regulome_evidence e
WHERE e.rsid IS NULL OR NOT EXISTS (SELECT 1 FROM rsid_map m WHERE m.RSID = e.rsid)
