-- The annotated rows: lookups with defaults, containing elements strictly inside the
-- block's variant span, fully equal rows of a block kept once.
WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block,
                   chr, start, "end" FROM ld_blocks),
rows AS (SELECT v.block, c.chr, v.chrom, v.pos, v.variant_id, v.ref, v.alt
         FROM variant_lists v JOIN cat c ON v.block = c.block),
ext AS (SELECT block, min(pos) - 1 AS min_start, max(pos) AS max_end FROM rows GROUP BY block),
af AS (SELECT variant_id, chrom, AF, CAST(AF_AFR AS FLOAT) AS AF_AFR, CAST(AF_AMR AS FLOAT) AS AF_AMR, CAST(AF_EAS AS FLOAT) AS AF_EAS, CAST(AF_EUR AS FLOAT) AS AF_EUR, CAST(AF_SAS AS FLOAT) AS AF_SAS FROM allele_freqs),
ev AS (SELECT m.ID AS variant_id, e.ChIP, e.Chromatin_accessibility, e.QTL, e.PWM
       FROM regulome_evidence e JOIN rsid_map m ON m.RSID = e.rsid),
sc AS (SELECT chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id,
              am_pathogenicity FROM missense_scores),
el AS (SELECT chrom, start, "end", bool_or(cCRE_label = 'CA') AS "CA", bool_or(cCRE_label = 'CA-CTCF') AS "CA-CTCF", bool_or(cCRE_label = 'CA-H3K4me3') AS "CA-H3K4me3", bool_or(cCRE_label = 'CA-TF') AS "CA-TF", bool_or(cCRE_label = 'PLS') AS "PLS", bool_or(cCRE_label = 'TF') AS "TF", bool_or(cCRE_label = 'dELS') AS "dELS", bool_or(cCRE_label = 'pELS') AS "pELS",
              list_sort(list(DISTINCT cCRE_label) FILTER (WHERE cCRE_label NOT IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS'))) AS other
       FROM ccre_elements GROUP BY chrom, start, "end"),
looked AS (
  SELECT r.*, f.AF, coalesce(f.AF_AFR, CAST(1e-7 AS FLOAT)) AS AF_AFR, coalesce(f.AF_AMR, CAST(1e-7 AS FLOAT)) AS AF_AMR, coalesce(f.AF_EAS, CAST(1e-7 AS FLOAT)) AS AF_EAS, coalesce(f.AF_EUR, CAST(1e-7 AS FLOAT)) AS AF_EUR, coalesce(f.AF_SAS, CAST(1e-7 AS FLOAT)) AS AF_SAS,
         coalesce(ev.ChIP, false) AS ChIP,
         coalesce(ev.Chromatin_accessibility, false) AS Chromatin_accessibility,
         coalesce(ev.QTL, false) AS QTL, coalesce(ev.PWM, false) AS PWM,
         coalesce(sc.am_pathogenicity, 0.0) AS am_pathogenicity
  FROM rows r
  LEFT JOIN af f ON f.variant_id = r.variant_id AND f.chrom = r.chr
  LEFT JOIN ev ON ev.variant_id = r.variant_id
  LEFT JOIN sc ON sc.variant_id = r.variant_id),
annotated AS (
  SELECT DISTINCT l.block, l.chrom, l.pos - 1 AS start, l.pos AS "end", l.variant_id, l.ref, l.alt,
         l.AF, l.AF_AFR, l.AF_AMR, l.AF_EAS, l.AF_EUR, l.AF_SAS, l.ChIP, l.Chromatin_accessibility, l.QTL, l.PWM, l.am_pathogenicity,
         coalesce(e."CA", false) AS "CA", coalesce(e."CA-CTCF", false) AS "CA-CTCF", coalesce(e."CA-H3K4me3", false) AS "CA-H3K4me3", coalesce(e."CA-TF", false) AS "CA-TF", coalesce(e."PLS", false) AS "PLS", coalesce(e."TF", false) AS "TF", coalesce(e."dELS", false) AS "dELS", coalesce(e."pELS", false) AS "pELS", e.other
  FROM looked l JOIN ext x ON x.block = l.block
  LEFT JOIN el e ON e.chrom = l.chrom AND l.chrom = l.chr
                AND e.start <= l.pos - 1 AND e."end" >= l.pos
                AND e.start > x.min_start AND e."end" < x.max_end),
n_in AS (SELECT block, count(*) AS n_input_rows FROM rows GROUP BY block),
n_out AS (SELECT block, count(*) AS n_output_rows FROM annotated GROUP BY block),
pv AS (SELECT block, variant_id, count(*) AS k FROM annotated WHERE variant_id IS NOT NULL
       GROUP BY block, variant_id),
pvb AS (SELECT block, count(*) FILTER (WHERE k > 1) AS n_split_variants,
               max(k) AS max_rows_per_variant FROM pv GROUP BY block)
SELECT o.block, coalesce(i.n_input_rows, 0) AS n_input_rows, o.n_output_rows,
       coalesce(p.n_split_variants, 0) AS n_split_variants,
       coalesce(p.max_rows_per_variant, 0) AS max_rows_per_variant
FROM n_out o LEFT JOIN n_in i ON i.block = o.block LEFT JOIN pvb p ON p.block = o.block
