-- Distinct element intervals per label sharing a base with a valid interval of each track.
WITH t AS (SELECT * FROM track_intervals WHERE "end" IS NOT NULL AND start IS NOT NULL AND "end" > start),
labels AS (SELECT unnest(['CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS']) AS cCRE_label),
found AS (SELECT e.cCRE_label, t.track, count(DISTINCT (e.chrom, e.start, e."end")) AS n_elements
          FROM ccre_elements e
          JOIN t ON t.chrom = e.chrom AND e.start < t."end" AND t.start < e."end"
          GROUP BY e.cCRE_label, t.track)
SELECT l.cCRE_label, k.track, coalesce(f.n_elements, 0) AS n_elements
FROM labels l CROSS JOIN track_catalog k
LEFT JOIN found f ON f.cCRE_label = l.cCRE_label AND f.track = k.track
