-- Evidence rows paired with every identifier map row of their rsid.
SELECT e.chrom, e.start, e."end", e.rsid AS RSID, e.ChIP, e.Chromatin_accessibility, e.QTL, e.PWM, e.Footprint, e.ranking, e.probability_score, m.ID
FROM regulome_evidence e JOIN rsid_map m ON m.RSID = e.rsid
