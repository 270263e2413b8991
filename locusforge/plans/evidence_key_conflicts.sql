-- Rsids whose evidence rows hold two or more flag combinations.
SELECT rsid, sum(n) AS n_rows, count(*) AS n_combinations
FROM (SELECT rsid, ChIP, Chromatin_accessibility, QTL, PWM, count(*) AS n
      FROM regulome_evidence WHERE rsid IS NOT NULL
      GROUP BY rsid, ChIP, Chromatin_accessibility, QTL, PWM)
GROUP BY rsid HAVING count(*) >= 2
