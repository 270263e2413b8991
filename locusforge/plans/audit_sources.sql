-- Row count and status of every expected input source.
WITH tables AS (
  SELECT 'ld_blocks' AS source, count(*) AS n_rows FROM ld_blocks
  UNION ALL SELECT 'variant_lists', count(*) FROM variant_lists
  UNION ALL SELECT 'ccre_elements', count(*) FROM ccre_elements
  UNION ALL SELECT 'allele_freqs', count(*) FROM allele_freqs
  UNION ALL SELECT 'regulome_evidence', count(*) FROM regulome_evidence
  UNION ALL SELECT 'rsid_map', count(*) FROM rsid_map
  UNION ALL SELECT 'missense_scores', count(*) FROM missense_scores),
tracks AS (SELECT track, count(*) AS n_rows FROM track_intervals GROUP BY track)
SELECT source, 'table' AS kind, n_rows, CASE WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM tables
UNION ALL
SELECT k.track, 'track', coalesce(t.n_rows, 0),
       CASE WHEN coalesce(t.n_rows, 0) = 0 THEN 'empty' ELSE 'ok' END
FROM track_catalog k LEFT JOIN tracks t ON t.track = k.track
UNION ALL
SELECT t.track, 'track', t.n_rows, 'unlisted' FROM tracks t
WHERE t.track NOT IN (SELECT track FROM track_catalog)
