-- Features scaled to [0, 1] per position with bounds over all examples.
WITH ex AS (SELECT row_number() OVER () AS rid, * FROM examples),
cells AS (SELECT rid, row_id, label, p, features[p] AS x FROM ex, range(1, len(features) + 1) r(p)),
b AS (SELECT p, min(x) AS lo, max(x) AS hi FROM cells GROUP BY p)
SELECT row_id, label,
       list(CASE WHEN b.hi = b.lo THEN 0.0 ELSE (x - b.lo) / (b.hi - b.lo) END ORDER BY cells.p) AS features
FROM cells JOIN b USING (p) GROUP BY rid, row_id, label
