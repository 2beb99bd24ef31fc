-- Mean logistic-loss gradient of every parameter of every stored model.
WITH base AS (
  SELECT m.model_id, e.features AS x, m.v, 2 * e.label - 1 AS y, (m.w0 + list_sum(list_transform(range(len(e.features)), lambda i: m.w[i + 1] * e.features[i + 1])) + 0.5 * list_sum(list_transform(range(len(m.v[1])), lambda f: pow(list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1])), 2) - list_sum(list_transform(range(len(e.features)), lambda i: pow(m.v[i + 1][f + 1] * e.features[i + 1], 2)))))) AS raw, list_transform(range(len(m.v[1])), lambda f: list_sum(list_transform(range(len(e.features)), lambda i: m.v[i + 1][f + 1] * e.features[i + 1]))) AS q
  FROM examples e, fm_models m),
g AS (SELECT *, (1 / (1 + exp(-y * raw)) - 1) * y AS g FROM base),
entries AS (
  SELECT model_id, 'w0' AS param, NULL::INTEGER AS feature, NULL::INTEGER AS factor, g AS gradient FROM g
  UNION ALL
  SELECT model_id, 'w', (i - 1)::INTEGER, NULL::INTEGER, g * x[i]
  FROM g, range(1, len(x) + 1) r(i)
  UNION ALL
  SELECT model_id, 'v', (i - 1)::INTEGER, (f - 1)::INTEGER, g * (x[i] * q[f] - v[i][f] * x[i] * x[i])
  FROM g, range(1, len(x) + 1) r(i), range(1, len(q) + 1) s(f))
SELECT model_id, param, feature, factor, avg(gradient) AS gradient FROM entries
GROUP BY model_id, param, feature, factor
