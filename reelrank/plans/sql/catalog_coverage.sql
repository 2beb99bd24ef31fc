-- Share of train movies recommended.
WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings),
train AS (SELECT * FROM pairs WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 <> 1),
test AS (SELECT * FROM pairs WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 = 1),
inter AS (SELECT DISTINCT user_id, movie_id FROM train),
deg AS (SELECT user_id, count(*) AS d FROM inter GROUP BY user_id),
pop AS (SELECT movie_id, count(*) AS n FROM inter GROUP BY movie_id),
co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + deg.d)) AS weight, count(*) AS support
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN deg ON deg.user_id = a.user_id
  GROUP BY 1, 2),
sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM co c JOIN pop ps ON ps.movie_id = c.src_id JOIN pop pd ON pd.movie_id = c.dst_id),
nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM sim) WHERE rank <= 10),
scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM nb nb JOIN inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM scores s WHERE NOT EXISTS (
      SELECT 1 FROM inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
train_users AS (SELECT DISTINCT user_id FROM train),
hits AS (SELECT count(*) AS h FROM recs r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM train_users)),
nusers AS (SELECT count(*) AS n FROM train_users),
cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM recs r
  LEFT JOIN trainpop tp ON tp.movie_id = r.movie_id),
report AS (
  SELECT CASE WHEN ntest.n = 0 THEN NULL ELSE hits.h / ntest.n END AS recall,
         CASE WHEN nusers.n = 0 THEN NULL ELSE hits.h / (10 * nusers.n) END AS precision,
         CASE WHEN cov.train_movies = 0 THEN NULL ELSE cov.rec_movies / cov.train_movies END AS coverage,
         popm.popularity
  FROM hits, ntest, nusers, cov, popm)
SELECT coverage FROM report
