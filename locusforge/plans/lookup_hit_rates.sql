-- Share of distinct listed variant ids each annotation source holds.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block, chr, start, "end" FROM ld_blocks),
r AS (SELECT v.* FROM variant_lists v JOIN cat c ON v.block = c.block WHERE v.variant_id IS NOT NULL),
ids AS (SELECT DISTINCT variant_id FROM r),
n AS (SELECT count(*) AS n FROM ids),
ev AS (SELECT DISTINCT m.ID AS variant_id FROM regulome_evidence e JOIN rsid_map m ON m.RSID = e.rsid),
sc AS (SELECT DISTINCT chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id FROM missense_scores),
el AS (SELECT DISTINCT r.variant_id FROM r
       JOIN ccre_elements e ON e.chrom = r.chrom AND e.start <= r.pos - 1 AND e."end" >= r.pos),
m AS (
  SELECT 'frequencies' AS source, count(*) AS n_matched FROM ids
    WHERE variant_id IN (SELECT variant_id FROM allele_freqs)
  UNION ALL SELECT 'evidence', count(*) FROM ids WHERE variant_id IN (SELECT variant_id FROM ev)
  UNION ALL SELECT 'pathogenicity', count(*) FROM ids WHERE variant_id IN (SELECT variant_id FROM sc)
  UNION ALL SELECT 'elements', count(*) FROM ids WHERE variant_id IN (SELECT variant_id FROM el))
SELECT m.source, n.n AS n_variants, m.n_matched,
       CAST(m.n_matched AS DOUBLE) / nullif(n.n, 0) AS match_rate
FROM m CROSS JOIN n
