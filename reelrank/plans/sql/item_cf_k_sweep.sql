-- Implicit recommender metrics at K = 5, 10, 20, 40.
WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings),
train AS (SELECT * FROM pairs WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 <> 1),
test AS (SELECT * FROM pairs WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 = 1),
k5_inter AS (SELECT DISTINCT user_id, movie_id FROM train),
k5_deg AS (SELECT user_id, count(*) AS d FROM k5_inter GROUP BY user_id),
k5_pop AS (SELECT movie_id, count(*) AS n FROM k5_inter GROUP BY movie_id),
k5_co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + k5_deg.d)) AS weight, count(*) AS support
  FROM k5_inter a JOIN k5_inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN k5_deg ON k5_deg.user_id = a.user_id
  GROUP BY 1, 2),
k5_sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM k5_co c JOIN k5_pop ps ON ps.movie_id = c.src_id JOIN k5_pop pd ON pd.movie_id = c.dst_id),
k5_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM k5_sim) WHERE rank <= 5),
k5_scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM k5_nb nb JOIN k5_inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
k5_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM k5_scores s WHERE NOT EXISTS (
      SELECT 1 FROM k5_inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
k5_train_users AS (SELECT DISTINCT user_id FROM train),
k5_hits AS (SELECT count(*) AS h FROM k5_recs r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
k5_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM k5_train_users)),
k5_nusers AS (SELECT count(*) AS n FROM k5_train_users),
k5_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM k5_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
k5_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
k5_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM k5_recs r
  LEFT JOIN k5_trainpop tp ON tp.movie_id = r.movie_id),
k5_report AS (
  SELECT CASE WHEN k5_ntest.n = 0 THEN NULL ELSE k5_hits.h / k5_ntest.n END AS recall,
         CASE WHEN k5_nusers.n = 0 THEN NULL ELSE k5_hits.h / (10 * k5_nusers.n) END AS precision,
         CASE WHEN k5_cov.train_movies = 0 THEN NULL ELSE k5_cov.rec_movies / k5_cov.train_movies END AS coverage,
         k5_popm.popularity
  FROM k5_hits, k5_ntest, k5_nusers, k5_cov, k5_popm),
k10_inter AS (SELECT DISTINCT user_id, movie_id FROM train),
k10_deg AS (SELECT user_id, count(*) AS d FROM k10_inter GROUP BY user_id),
k10_pop AS (SELECT movie_id, count(*) AS n FROM k10_inter GROUP BY movie_id),
k10_co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + k10_deg.d)) AS weight, count(*) AS support
  FROM k10_inter a JOIN k10_inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN k10_deg ON k10_deg.user_id = a.user_id
  GROUP BY 1, 2),
k10_sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM k10_co c JOIN k10_pop ps ON ps.movie_id = c.src_id JOIN k10_pop pd ON pd.movie_id = c.dst_id),
k10_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM k10_sim) WHERE rank <= 10),
k10_scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM k10_nb nb JOIN k10_inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
k10_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM k10_scores s WHERE NOT EXISTS (
      SELECT 1 FROM k10_inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
k10_train_users AS (SELECT DISTINCT user_id FROM train),
k10_hits AS (SELECT count(*) AS h FROM k10_recs r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
k10_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM k10_train_users)),
k10_nusers AS (SELECT count(*) AS n FROM k10_train_users),
k10_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM k10_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
k10_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
k10_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM k10_recs r
  LEFT JOIN k10_trainpop tp ON tp.movie_id = r.movie_id),
k10_report AS (
  SELECT CASE WHEN k10_ntest.n = 0 THEN NULL ELSE k10_hits.h / k10_ntest.n END AS recall,
         CASE WHEN k10_nusers.n = 0 THEN NULL ELSE k10_hits.h / (10 * k10_nusers.n) END AS precision,
         CASE WHEN k10_cov.train_movies = 0 THEN NULL ELSE k10_cov.rec_movies / k10_cov.train_movies END AS coverage,
         k10_popm.popularity
  FROM k10_hits, k10_ntest, k10_nusers, k10_cov, k10_popm),
k20_inter AS (SELECT DISTINCT user_id, movie_id FROM train),
k20_deg AS (SELECT user_id, count(*) AS d FROM k20_inter GROUP BY user_id),
k20_pop AS (SELECT movie_id, count(*) AS n FROM k20_inter GROUP BY movie_id),
k20_co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + k20_deg.d)) AS weight, count(*) AS support
  FROM k20_inter a JOIN k20_inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN k20_deg ON k20_deg.user_id = a.user_id
  GROUP BY 1, 2),
k20_sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM k20_co c JOIN k20_pop ps ON ps.movie_id = c.src_id JOIN k20_pop pd ON pd.movie_id = c.dst_id),
k20_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM k20_sim) WHERE rank <= 20),
k20_scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM k20_nb nb JOIN k20_inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
k20_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM k20_scores s WHERE NOT EXISTS (
      SELECT 1 FROM k20_inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
k20_train_users AS (SELECT DISTINCT user_id FROM train),
k20_hits AS (SELECT count(*) AS h FROM k20_recs r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
k20_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM k20_train_users)),
k20_nusers AS (SELECT count(*) AS n FROM k20_train_users),
k20_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM k20_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
k20_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
k20_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM k20_recs r
  LEFT JOIN k20_trainpop tp ON tp.movie_id = r.movie_id),
k20_report AS (
  SELECT CASE WHEN k20_ntest.n = 0 THEN NULL ELSE k20_hits.h / k20_ntest.n END AS recall,
         CASE WHEN k20_nusers.n = 0 THEN NULL ELSE k20_hits.h / (10 * k20_nusers.n) END AS precision,
         CASE WHEN k20_cov.train_movies = 0 THEN NULL ELSE k20_cov.rec_movies / k20_cov.train_movies END AS coverage,
         k20_popm.popularity
  FROM k20_hits, k20_ntest, k20_nusers, k20_cov, k20_popm),
k40_inter AS (SELECT DISTINCT user_id, movie_id FROM train),
k40_deg AS (SELECT user_id, count(*) AS d FROM k40_inter GROUP BY user_id),
k40_pop AS (SELECT movie_id, count(*) AS n FROM k40_inter GROUP BY movie_id),
k40_co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + k40_deg.d)) AS weight, count(*) AS support
  FROM k40_inter a JOIN k40_inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN k40_deg ON k40_deg.user_id = a.user_id
  GROUP BY 1, 2),
k40_sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM k40_co c JOIN k40_pop ps ON ps.movie_id = c.src_id JOIN k40_pop pd ON pd.movie_id = c.dst_id),
k40_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM k40_sim) WHERE rank <= 40),
k40_scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM k40_nb nb JOIN k40_inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
k40_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM k40_scores s WHERE NOT EXISTS (
      SELECT 1 FROM k40_inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
k40_train_users AS (SELECT DISTINCT user_id FROM train),
k40_hits AS (SELECT count(*) AS h FROM k40_recs r
  WHERE EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
k40_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM test) t
  WHERE t.user_id IN (SELECT user_id FROM k40_train_users)),
k40_nusers AS (SELECT count(*) AS n FROM k40_train_users),
k40_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM k40_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM train) AS train_movies),
k40_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM train GROUP BY 1),
k40_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM k40_recs r
  LEFT JOIN k40_trainpop tp ON tp.movie_id = r.movie_id),
k40_report AS (
  SELECT CASE WHEN k40_ntest.n = 0 THEN NULL ELSE k40_hits.h / k40_ntest.n END AS recall,
         CASE WHEN k40_nusers.n = 0 THEN NULL ELSE k40_hits.h / (10 * k40_nusers.n) END AS precision,
         CASE WHEN k40_cov.train_movies = 0 THEN NULL ELSE k40_cov.rec_movies / k40_cov.train_movies END AS coverage,
         k40_popm.popularity
  FROM k40_hits, k40_ntest, k40_nusers, k40_cov, k40_popm)
SELECT 5::INTEGER AS k, recall, precision, coverage, popularity FROM k5_report
UNION ALL
SELECT 10::INTEGER AS k, recall, precision, coverage, popularity FROM k10_report
UNION ALL
SELECT 20::INTEGER AS k, recall, precision, coverage, popularity FROM k20_report
UNION ALL
SELECT 40::INTEGER AS k, recall, precision, coverage, popularity FROM k40_report
