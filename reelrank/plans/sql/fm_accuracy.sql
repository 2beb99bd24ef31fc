-- Accuracy of every stored model on the examples.
WITH s AS (SELECT m.model_id, e.label, 1 / (1 + exp(-(m.w0 + list_sum(list_transform(range(len(e.features)), lambda i: m.w[i + 1] * e.features[i + 1])) + 0.5 * list_sum(list_transform(range(len(m.v[1])), lambda f: pow(list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1])), 2) - list_sum(list_transform(range(len(e.features)), lambda i: pow(m.v[i + 1][f + 1] * e.features[i + 1], 2)))))))) AS p FROM examples e, fm_models m)
SELECT model_id, count(*) AS n_rows,
       count(*) FILTER (WHERE CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END <> label) AS n_errors,
       1 - count(*) FILTER (WHERE CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END <> label) / count(*) AS accuracy
FROM s GROUP BY model_id
