-- Truncated cosine of every distinct requested pair with two vectors.
WITH p AS (SELECT DISTINCT src_id, dst_id FROM vector_pairs),
v AS (SELECT movie_id, embedding FROM movie_vectors WHERE embedding IS NOT NULL),
j AS (SELECT p.src_id, p.dst_id, va.embedding AS a, vb.embedding AS b
      FROM p JOIN v va ON va.movie_id = p.src_id JOIN v vb ON vb.movie_id = p.dst_id)
SELECT src_id, dst_id, CASE WHEN sqrt(list_sum(list_transform(a[1:least(len(a), len(b))], lambda x: x * x)))
            * sqrt(list_sum(list_transform(b[1:least(len(a), len(b))], lambda x: x * x))) = 0
          OR least(len(a), len(b)) = 0 THEN 0.0
     ELSE list_sum(list_transform(range(1, least(len(a), len(b)) + 1), lambda k: a[k] * b[k]))
          / (sqrt(list_sum(list_transform(a[1:least(len(a), len(b))], lambda x: x * x)))
             * sqrt(list_sum(list_transform(b[1:least(len(a), len(b))], lambda x: x * x)))) END AS sim FROM j
