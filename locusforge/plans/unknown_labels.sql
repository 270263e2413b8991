-- Element rows whose label is none of the known eight.
SELECT cCRE_label, count(*) AS n_rows, count(DISTINCT (chrom, start, "end")) AS n_intervals
FROM ccre_elements WHERE cCRE_label NOT IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS') GROUP BY cCRE_label
