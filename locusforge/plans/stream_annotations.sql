-- Clean variants with everything known about their site and identifier, one row each.
WITH v AS (
  SELECT chrom, pos, translate(ref, 'acgt', 'ACGT') AS ref, translate(alt, 'acgt', 'ACGT') AS alt
  FROM variant_lists
), clean AS (
  SELECT DISTINCT b.chr || '_' || b.start || '_' || b."end" AS block, v.chrom, v.pos,
         v.chrom || '_' || v.pos || '_' || v.ref || '_' || v.alt AS variant_id, v.ref, v.alt
  FROM v JOIN ld_blocks b ON b.chr = v.chrom AND b.start < v.pos AND v.pos <= b."end"
  WHERE regexp_full_match(v.ref, '[ACGT]+') AND regexp_full_match(v.alt, '[ACGT]+')
), sites AS (
  SELECT DISTINCT chrom, pos FROM clean
), hit AS (
  SELECT s.chrom, s.pos, list_sort(list(DISTINCT t.track)) AS tracks
  FROM sites s JOIN track_intervals t ON t.chrom = s.chrom AND t.start < s.pos AND t."end" >= s.pos
  GROUP BY ALL
), held AS (
  SELECT s.chrom, s.pos, list_sort(list(DISTINCT e.cCRE_label)) AS labels
  FROM sites s JOIN ccre_elements e ON e.chrom = s.chrom AND e.start < s.pos AND e."end" >= s.pos
  WHERE e.cCRE_label IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS')
  GROUP BY ALL
), freqs AS (
  SELECT variant_id, chrom, max(AF_AFR) FILTER (NOT isnan(AF_AFR)) AS afr,
         max(AF_AMR) FILTER (NOT isnan(AF_AMR)) AS amr, max(AF_EAS) FILTER (NOT isnan(AF_EAS)) AS eas,
         max(AF_EUR) FILTER (NOT isnan(AF_EUR)) AS eur, max(AF_SAS) FILTER (NOT isnan(AF_SAS)) AS sas
  FROM allele_freqs GROUP BY ALL
), flags AS (
  SELECT m.ID AS variant_id, bool_or(ChIP) AS chip, bool_or(Chromatin_accessibility) AS open,
         bool_or(QTL) AS qtl, bool_or(PWM) AS pwm
  FROM regulome_evidence e JOIN rsid_map m ON m.RSID = e.rsid GROUP BY ALL
), scores AS (
  SELECT chrom || '_' || pos || '_' || ref || '_' || alt AS variant_id, max(am_pathogenicity) AS score
  FROM missense_scores WHERE NOT isnan(am_pathogenicity) GROUP BY ALL
)
SELECT c.*, coalesce(tracks, []) AS tracks, coalesce(labels, []) AS labels,
       coalesce(afr, 1e-7)::FLOAT AS AF_AFR, coalesce(amr, 1e-7)::FLOAT AS AF_AMR,
       coalesce(eas, 1e-7)::FLOAT AS AF_EAS, coalesce(eur, 1e-7)::FLOAT AS AF_EUR,
       coalesce(sas, 1e-7)::FLOAT AS AF_SAS, coalesce(chip, false) AS ChIP,
       coalesce(open, false) AS Chromatin_accessibility, coalesce(qtl, false) AS QTL,
       coalesce(pwm, false) AS PWM, coalesce(score, 0) AS am_pathogenicity
FROM clean c LEFT JOIN hit USING (chrom, pos) LEFT JOIN held USING (chrom, pos)
LEFT JOIN freqs USING (variant_id, chrom) LEFT JOIN flags USING (variant_id)
LEFT JOIN scores USING (variant_id)
