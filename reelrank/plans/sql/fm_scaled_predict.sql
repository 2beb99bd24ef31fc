-- Held-out examples scaled with train bounds and scored by model 1.
WITH tr AS (SELECT * FROM examples WHERE NOT suffix(row_id, '0')),
te AS (SELECT row_number() OVER () AS rid, * FROM examples WHERE suffix(row_id, '0')),
b AS (SELECT p, min(features[p]) AS lo, max(features[p]) AS hi FROM tr, range(1, len(features) + 1) r(p) GROUP BY p),
scaled AS (
  SELECT rid, row_id, label,
         list(CASE WHEN b.hi = b.lo THEN 0.0 ELSE (features[p] - b.lo) / (b.hi - b.lo) END ORDER BY p) AS features
  FROM te, range(1, len(features) + 1) r(p) JOIN b USING (p) GROUP BY rid, row_id, label),
s AS (SELECT e.row_id, e.label, 1 / (1 + exp(-(m.w0 + list_sum(list_transform(range(len(e.features)), lambda i: m.w[i + 1] * e.features[i + 1])) + 0.5 * list_sum(list_transform(range(len(m.v[1])), lambda f: pow(list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1])), 2) - list_sum(list_transform(range(len(e.features)), lambda i: pow(m.v[i + 1][f + 1] * e.features[i + 1], 2)))))))) AS probability
      FROM scaled e, fm_models m WHERE m.model_id = 1)
SELECT row_id, label, probability, CASE WHEN probability >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM s
