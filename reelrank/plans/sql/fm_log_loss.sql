-- Mean logistic loss of every stored model.
WITH s AS (SELECT m.model_id, (2 * e.label - 1) * (m.w0 + list_sum(list_transform(range(len(e.features)), lambda i: m.w[i + 1] * e.features[i + 1])) + 0.5 * list_sum(list_transform(range(len(m.v[1])), lambda f: pow(list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1])), 2) - list_sum(list_transform(range(len(e.features)), lambda i: pow(m.v[i + 1][f + 1] * e.features[i + 1], 2)))))) AS z FROM examples e, fm_models m)
SELECT model_id, avg(greatest(-z, 0) + ln(1 + exp(-abs(z)))) AS log_loss FROM s GROUP BY model_id
