-- Recall and precision of the implicit lists at N = 1, 5, 10, 20.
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
  WHERE rank <= 20),
recs1 AS (SELECT * FROM recs WHERE rank <= 1),
n1_train_users AS (SELECT DISTINCT user_id FROM train),
n1_hits AS (SELECT count(*) AS h FROM recs1 r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
n1_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM n1_train_users)),
n1_nusers AS (SELECT count(*) AS n FROM n1_train_users),
n1_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM recs1) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
n1_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
n1_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM recs1 r
  LEFT JOIN n1_trainpop tp ON tp.movie_id = r.movie_id),
n1_report AS (
  SELECT CASE WHEN n1_ntest.n = 0 THEN NULL ELSE n1_hits.h / n1_ntest.n END AS recall,
         CASE WHEN n1_nusers.n = 0 THEN NULL ELSE n1_hits.h / (1 * n1_nusers.n) END AS precision,
         CASE WHEN n1_cov.train_movies = 0 THEN NULL ELSE n1_cov.rec_movies / n1_cov.train_movies END AS coverage,
         n1_popm.popularity
  FROM n1_hits, n1_ntest, n1_nusers, n1_cov, n1_popm),
recs5 AS (SELECT * FROM recs WHERE rank <= 5),
n5_train_users AS (SELECT DISTINCT user_id FROM train),
n5_hits AS (SELECT count(*) AS h FROM recs5 r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
n5_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM n5_train_users)),
n5_nusers AS (SELECT count(*) AS n FROM n5_train_users),
n5_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM recs5) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
n5_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
n5_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM recs5 r
  LEFT JOIN n5_trainpop tp ON tp.movie_id = r.movie_id),
n5_report AS (
  SELECT CASE WHEN n5_ntest.n = 0 THEN NULL ELSE n5_hits.h / n5_ntest.n END AS recall,
         CASE WHEN n5_nusers.n = 0 THEN NULL ELSE n5_hits.h / (5 * n5_nusers.n) END AS precision,
         CASE WHEN n5_cov.train_movies = 0 THEN NULL ELSE n5_cov.rec_movies / n5_cov.train_movies END AS coverage,
         n5_popm.popularity
  FROM n5_hits, n5_ntest, n5_nusers, n5_cov, n5_popm),
recs10 AS (SELECT * FROM recs WHERE rank <= 10),
n10_train_users AS (SELECT DISTINCT user_id FROM train),
n10_hits AS (SELECT count(*) AS h FROM recs10 r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
n10_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM n10_train_users)),
n10_nusers AS (SELECT count(*) AS n FROM n10_train_users),
n10_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM recs10) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
n10_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
n10_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM recs10 r
  LEFT JOIN n10_trainpop tp ON tp.movie_id = r.movie_id),
n10_report AS (
  SELECT CASE WHEN n10_ntest.n = 0 THEN NULL ELSE n10_hits.h / n10_ntest.n END AS recall,
         CASE WHEN n10_nusers.n = 0 THEN NULL ELSE n10_hits.h / (10 * n10_nusers.n) END AS precision,
         CASE WHEN n10_cov.train_movies = 0 THEN NULL ELSE n10_cov.rec_movies / n10_cov.train_movies END AS coverage,
         n10_popm.popularity
  FROM n10_hits, n10_ntest, n10_nusers, n10_cov, n10_popm),
recs20 AS (SELECT * FROM recs WHERE rank <= 20),
n20_train_users AS (SELECT DISTINCT user_id FROM train),
n20_hits AS (SELECT count(*) AS h FROM recs20 r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
n20_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM n20_train_users)),
n20_nusers AS (SELECT count(*) AS n FROM n20_train_users),
n20_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM recs20) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
n20_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
n20_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM recs20 r
  LEFT JOIN n20_trainpop tp ON tp.movie_id = r.movie_id),
n20_report AS (
  SELECT CASE WHEN n20_ntest.n = 0 THEN NULL ELSE n20_hits.h / n20_ntest.n END AS recall,
         CASE WHEN n20_nusers.n = 0 THEN NULL ELSE n20_hits.h / (20 * n20_nusers.n) END AS precision,
         CASE WHEN n20_cov.train_movies = 0 THEN NULL ELSE n20_cov.rec_movies / n20_cov.train_movies END AS coverage,
         n20_popm.popularity
  FROM n20_hits, n20_ntest, n20_nusers, n20_cov, n20_popm)
SELECT 1::INTEGER AS n, recall, precision FROM n1_report
UNION ALL
SELECT 5::INTEGER AS n, recall, precision FROM n5_report
UNION ALL
SELECT 10::INTEGER AS n, recall, precision FROM n10_report
UNION ALL
SELECT 20::INTEGER AS n, recall, precision FROM n20_report
