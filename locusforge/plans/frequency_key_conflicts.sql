-- Variant ids whose frequency rows hold different values.
SELECT variant_id, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT variant_id, AF, AF_AFR, AF_AMR, AF_EAS, AF_EUR, AF_SAS, count(*) AS n
      FROM allele_freqs GROUP BY variant_id, AF, AF_AFR, AF_AMR, AF_EAS, AF_EUR, AF_SAS)
GROUP BY variant_id HAVING count(*) >= 2
