-- Element intervals carrying two or more known labels.
SELECT chrom, start, "end",
       list_sort(list(DISTINCT cCRE_label) FILTER (WHERE cCRE_label IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS'))) AS labels,
       count(*) AS n_rows
FROM ccre_elements GROUP BY chrom, start, "end"
HAVING count(DISTINCT cCRE_label) FILTER (WHERE cCRE_label IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS')) >= 2
