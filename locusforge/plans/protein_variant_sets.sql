WITH listed AS (
  SELECT DISTINCT variant_id FROM variant_lists
  WHERE variant_id IS NOT NULL AND block IN (SELECT chr || '_' || start || '_' || "end" FROM ld_blocks)
), scored AS (
  SELECT chrom || '_' || pos || '_' || ref || '_' || alt AS variant_id, uniprot_id,
         bool_or(coalesce(am_class = 'likely_pathogenic', false)) AS harmful
  FROM missense_scores GROUP BY ALL
), frequent AS (
  SELECT variant_id, max(value) AS best
  FROM (UNPIVOT allele_freqs ON AF_AFR, AF_AMR, AF_EAS, AF_EUR, AF_SAS)
  WHERE NOT isnan(value) GROUP BY variant_id
)
SELECT uniprot_id, count(*) AS n_variants, count_if(harmful) AS n_pathogenic,
       coalesce(list(variant_id ORDER BY variant_id)
                FILTER (WHERE harmful AND coalesce(best, 1e-7) < 0.01), []) AS rare_pathogenic
FROM scored JOIN listed USING (variant_id) LEFT JOIN frequent USING (variant_id)
GROUP BY uniprot_id
