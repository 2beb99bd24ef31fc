-- Exact top-10 movies by truncated cosine of embeddings.
WITH v AS (SELECT movie_id, embedding FROM movie_vectors WHERE embedding IS NOT NULL),
j AS (SELECT va.movie_id AS src_id, vb.movie_id AS dst_id, va.embedding AS a, vb.embedding AS b
      FROM v va JOIN v vb ON va.movie_id <> vb.movie_id),
s AS (SELECT src_id, dst_id, CASE WHEN sqrt(list_sum(list_transform(a[1:least(len(a), len(b))], lambda x: x * x)))
            * sqrt(list_sum(list_transform(b[1:least(len(a), len(b))], lambda x: x * x))) = 0
          OR least(len(a), len(b)) = 0 THEN 0.0
     ELSE list_sum(list_transform(range(1, least(len(a), len(b)) + 1), lambda k: a[k] * b[k]))
          / (sqrt(list_sum(list_transform(a[1:least(len(a), len(b))], lambda x: x * x)))
             * sqrt(list_sum(list_transform(b[1:least(len(a), len(b))], lambda x: x * x)))) END AS sim FROM j)
SELECT src_id, dst_id, sim, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank FROM s)
WHERE rank <= 10
