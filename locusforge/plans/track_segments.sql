-- Pieces between neighbouring interval ends, with their tracks, joined where the tracks are equal.
WITH valid AS (
  SELECT DISTINCT track, chrom, start, "end" FROM track_intervals WHERE "end" > start
), cuts AS (
  SELECT chrom, start AS edge FROM valid UNION SELECT chrom, "end" FROM valid
), pieces AS (
  SELECT chrom, edge AS start, lead(edge) OVER (PARTITION BY chrom ORDER BY edge) AS "end" FROM cuts
), covered AS (
  SELECT p.chrom, p.start, p."end", list_sort(list(DISTINCT v.track)) AS tracks
  FROM pieces p JOIN valid v ON v.chrom = p.chrom AND v.start <= p.start AND v."end" >= p."end"
  GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag("end") OVER w = start AND lag(tracks) OVER w = tracks THEN 0 ELSE 1 END AS opens
  FROM covered WINDOW w AS (PARTITION BY chrom ORDER BY start)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY chrom ORDER BY start) AS k FROM marked
), segments AS (
  SELECT chrom, min(start) AS start, max("end") AS "end", any_value(tracks) AS tracks
  FROM numbered GROUP BY chrom, k
), sites AS (SELECT DISTINCT chrom, pos FROM variant_lists)
SELECT s.chrom, s.start, s."end", s.tracks, count(v.pos) AS n_sites
FROM segments s LEFT JOIN sites v ON v.chrom = s.chrom AND v.pos > s.start AND v.pos <= s."end"
GROUP BY ALL
