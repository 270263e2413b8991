-- Frequency rows of catalogued chromosomes with population columns as floats.
SELECT variant_id, chrom, CAST(AF_AFR AS FLOAT) AS AF_AFR, CAST(AF_AMR AS FLOAT) AS AF_AMR, CAST(AF_EAS AS FLOAT) AS AF_EAS, CAST(AF_EUR AS FLOAT) AS AF_EUR, CAST(AF_SAS AS FLOAT) AS AF_SAS
FROM allele_freqs WHERE chrom IN (SELECT chr FROM ld_blocks)
