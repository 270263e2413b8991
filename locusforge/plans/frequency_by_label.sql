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
vl AS (SELECT variant_id, bool_or("CA") AS "CA", bool_or("CA-CTCF") AS "CA-CTCF", bool_or("CA-H3K4me3") AS "CA-H3K4me3", bool_or("CA-TF") AS "CA-TF", bool_or("PLS") AS "PLS", bool_or("TF") AS "TF", bool_or("dELS") AS "dELS", bool_or("pELS") AS "pELS" FROM annotated WHERE variant_id IS NOT NULL GROUP BY variant_id),
pairs AS (SELECT DISTINCT a.variant_id, c.chr FROM annotated a JOIN cat c ON c.block = a.block
          WHERE a.variant_id IS NOT NULL),
vals AS (SELECT p.variant_id, max(CASE WHEN isnan(f.AF_AFR) THEN NULL ELSE f.AF_AFR END) AS v_AFR, max(CASE WHEN isnan(f.AF_AMR) THEN NULL ELSE f.AF_AMR END) AS v_AMR, max(CASE WHEN isnan(f.AF_EAS) THEN NULL ELSE f.AF_EAS END) AS v_EAS, max(CASE WHEN isnan(f.AF_EUR) THEN NULL ELSE f.AF_EUR END) AS v_EUR, max(CASE WHEN isnan(f.AF_SAS) THEN NULL ELSE f.AF_SAS END) AS v_SAS FROM pairs p
         LEFT JOIN allele_freqs f ON f.variant_id = p.variant_id AND f.chrom = p.chr
         GROUP BY p.variant_id),
joined AS (SELECT vl.*, vals.v_AFR, vals.v_AMR, vals.v_EAS, vals.v_EUR, vals.v_SAS FROM vl
           LEFT JOIN vals ON vals.variant_id = vl.variant_id)
  SELECT 'CA' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "CA") AS n_variants, avg(v_AFR) FILTER (WHERE "CA") AS mean_af FROM joined
  UNION ALL SELECT 'CA' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "CA") AS n_variants, avg(v_AMR) FILTER (WHERE "CA") AS mean_af FROM joined
  UNION ALL SELECT 'CA' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "CA") AS n_variants, avg(v_EAS) FILTER (WHERE "CA") AS mean_af FROM joined
  UNION ALL SELECT 'CA' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "CA") AS n_variants, avg(v_EUR) FILTER (WHERE "CA") AS mean_af FROM joined
  UNION ALL SELECT 'CA' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "CA") AS n_variants, avg(v_SAS) FILTER (WHERE "CA") AS mean_af FROM joined
  UNION ALL SELECT 'CA-CTCF' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "CA-CTCF") AS n_variants, avg(v_AFR) FILTER (WHERE "CA-CTCF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-CTCF' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "CA-CTCF") AS n_variants, avg(v_AMR) FILTER (WHERE "CA-CTCF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-CTCF' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "CA-CTCF") AS n_variants, avg(v_EAS) FILTER (WHERE "CA-CTCF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-CTCF' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "CA-CTCF") AS n_variants, avg(v_EUR) FILTER (WHERE "CA-CTCF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-CTCF' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "CA-CTCF") AS n_variants, avg(v_SAS) FILTER (WHERE "CA-CTCF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-H3K4me3' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "CA-H3K4me3") AS n_variants, avg(v_AFR) FILTER (WHERE "CA-H3K4me3") AS mean_af FROM joined
  UNION ALL SELECT 'CA-H3K4me3' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "CA-H3K4me3") AS n_variants, avg(v_AMR) FILTER (WHERE "CA-H3K4me3") AS mean_af FROM joined
  UNION ALL SELECT 'CA-H3K4me3' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "CA-H3K4me3") AS n_variants, avg(v_EAS) FILTER (WHERE "CA-H3K4me3") AS mean_af FROM joined
  UNION ALL SELECT 'CA-H3K4me3' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "CA-H3K4me3") AS n_variants, avg(v_EUR) FILTER (WHERE "CA-H3K4me3") AS mean_af FROM joined
  UNION ALL SELECT 'CA-H3K4me3' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "CA-H3K4me3") AS n_variants, avg(v_SAS) FILTER (WHERE "CA-H3K4me3") AS mean_af FROM joined
  UNION ALL SELECT 'CA-TF' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "CA-TF") AS n_variants, avg(v_AFR) FILTER (WHERE "CA-TF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-TF' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "CA-TF") AS n_variants, avg(v_AMR) FILTER (WHERE "CA-TF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-TF' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "CA-TF") AS n_variants, avg(v_EAS) FILTER (WHERE "CA-TF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-TF' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "CA-TF") AS n_variants, avg(v_EUR) FILTER (WHERE "CA-TF") AS mean_af FROM joined
  UNION ALL SELECT 'CA-TF' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "CA-TF") AS n_variants, avg(v_SAS) FILTER (WHERE "CA-TF") AS mean_af FROM joined
  UNION ALL SELECT 'PLS' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "PLS") AS n_variants, avg(v_AFR) FILTER (WHERE "PLS") AS mean_af FROM joined
  UNION ALL SELECT 'PLS' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "PLS") AS n_variants, avg(v_AMR) FILTER (WHERE "PLS") AS mean_af FROM joined
  UNION ALL SELECT 'PLS' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "PLS") AS n_variants, avg(v_EAS) FILTER (WHERE "PLS") AS mean_af FROM joined
  UNION ALL SELECT 'PLS' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "PLS") AS n_variants, avg(v_EUR) FILTER (WHERE "PLS") AS mean_af FROM joined
  UNION ALL SELECT 'PLS' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "PLS") AS n_variants, avg(v_SAS) FILTER (WHERE "PLS") AS mean_af FROM joined
  UNION ALL SELECT 'TF' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "TF") AS n_variants, avg(v_AFR) FILTER (WHERE "TF") AS mean_af FROM joined
  UNION ALL SELECT 'TF' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "TF") AS n_variants, avg(v_AMR) FILTER (WHERE "TF") AS mean_af FROM joined
  UNION ALL SELECT 'TF' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "TF") AS n_variants, avg(v_EAS) FILTER (WHERE "TF") AS mean_af FROM joined
  UNION ALL SELECT 'TF' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "TF") AS n_variants, avg(v_EUR) FILTER (WHERE "TF") AS mean_af FROM joined
  UNION ALL SELECT 'TF' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "TF") AS n_variants, avg(v_SAS) FILTER (WHERE "TF") AS mean_af FROM joined
  UNION ALL SELECT 'dELS' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "dELS") AS n_variants, avg(v_AFR) FILTER (WHERE "dELS") AS mean_af FROM joined
  UNION ALL SELECT 'dELS' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "dELS") AS n_variants, avg(v_AMR) FILTER (WHERE "dELS") AS mean_af FROM joined
  UNION ALL SELECT 'dELS' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "dELS") AS n_variants, avg(v_EAS) FILTER (WHERE "dELS") AS mean_af FROM joined
  UNION ALL SELECT 'dELS' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "dELS") AS n_variants, avg(v_EUR) FILTER (WHERE "dELS") AS mean_af FROM joined
  UNION ALL SELECT 'dELS' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "dELS") AS n_variants, avg(v_SAS) FILTER (WHERE "dELS") AS mean_af FROM joined
  UNION ALL SELECT 'pELS' AS cCRE_label, 'AFR' AS population, count(v_AFR) FILTER (WHERE "pELS") AS n_variants, avg(v_AFR) FILTER (WHERE "pELS") AS mean_af FROM joined
  UNION ALL SELECT 'pELS' AS cCRE_label, 'AMR' AS population, count(v_AMR) FILTER (WHERE "pELS") AS n_variants, avg(v_AMR) FILTER (WHERE "pELS") AS mean_af FROM joined
  UNION ALL SELECT 'pELS' AS cCRE_label, 'EAS' AS population, count(v_EAS) FILTER (WHERE "pELS") AS n_variants, avg(v_EAS) FILTER (WHERE "pELS") AS mean_af FROM joined
  UNION ALL SELECT 'pELS' AS cCRE_label, 'EUR' AS population, count(v_EUR) FILTER (WHERE "pELS") AS n_variants, avg(v_EUR) FILTER (WHERE "pELS") AS mean_af FROM joined
  UNION ALL SELECT 'pELS' AS cCRE_label, 'SAS' AS population, count(v_SAS) FILTER (WHERE "pELS") AS n_variants, avg(v_SAS) FILTER (WHERE "pELS") AS mean_af FROM joined
