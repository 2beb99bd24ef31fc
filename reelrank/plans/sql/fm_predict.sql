-- Raw output, probability and class of every stored model on every example.
WITH s AS (SELECT m.model_id, e.row_id, (m.w0 + list_sum(list_transform(range(len(e.features)), lambda i: m.w[i + 1] * e.features[i + 1])) + 0.5 * list_sum(list_transform(range(len(m.v[1])), lambda f: pow(list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1])), 2) - list_sum(list_transform(range(len(e.features)), lambda i: pow(m.v[i + 1][f + 1] * e.features[i + 1], 2)))))) AS raw FROM examples e, fm_models m)
SELECT model_id, row_id, raw, 1 / (1 + exp(-raw)) AS probability,
       CASE WHEN 1 / (1 + exp(-raw)) >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM s
