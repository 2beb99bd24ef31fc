-- Last ten user-based recommendation rows by (user, rank).
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM rated GROUP BY 1),
dots AS (
  SELECT a.user_id AS src_id, b.user_id AS dst_id, sum(a.rating * b.rating) AS dot, count(*) AS support
  FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
  GROUP BY 1, 2),
sim AS (
  SELECT d.src_id, d.dst_id,
         CASE WHEN ns.norm * nd.norm = 0 THEN 0.0 ELSE d.dot / (ns.norm * nd.norm) END AS sim, d.support
  FROM dots d JOIN norms ns ON ns.user_id = d.src_id JOIN norms nd ON nd.user_id = d.dst_id),
nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM sim) WHERE rank <= 10),
scores AS (
  SELECT nb.src_id AS user_id, r.movie_id, sum(nb.sim * r.rating) AS score
  FROM nb nb JOIN rated r ON r.user_id = nb.dst_id GROUP BY 1, 2),
recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM scores s WHERE NOT EXISTS (SELECT 1 FROM ratings x
      WHERE x.user_id = s.user_id AND x.movie_id = s.movie_id))
  WHERE rank <= 10)
SELECT * FROM recs ORDER BY user_id DESC, rank DESC LIMIT 10
