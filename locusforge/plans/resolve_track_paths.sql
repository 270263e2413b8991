-- Source directory, path and output column position of each expected track.
WITH d AS (
  SELECT track, file_name,
         CASE WHEN track IN ('RoCC', 'UCE') THEN 'conservation'
              WHEN contains(track, 'Fetal') THEN 'fetal' ELSE 'adult' END AS directory_used,
         CASE WHEN track = 'RoCC' THEN 1 WHEN track = 'UCE' THEN 2 ELSE 0 END AS grp
  FROM track_catalog)
SELECT track,
       CAST(row_number() OVER (ORDER BY grp, track) AS INTEGER) AS position,
       directory_used, directory_used || '/' || file_name AS path
FROM d
