-- Zero-filled cosine between movies (norms over all raters).
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM rated GROUP BY 1),
dots AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id, sum(a.rating * b.rating) AS dot, count(*) AS support
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT d.src_id, d.dst_id,
       CASE WHEN ns.norm * nd.norm = 0 THEN 0.0 ELSE d.dot / (ns.norm * nd.norm) END AS sim, d.support
FROM dots d JOIN norms ns ON ns.movie_id = d.src_id JOIN norms nd ON nd.movie_id = d.dst_id
