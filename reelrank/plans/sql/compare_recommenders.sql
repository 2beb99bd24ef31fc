-- Three recommenders evaluated on one parity split of averaged ratings.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2),
rtrain AS (SELECT * FROM rated WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 <> 1),
rtest AS (SELECT * FROM rated WHERE (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 2 = 1),
a_inter AS (SELECT DISTINCT user_id, movie_id FROM rtrain),
a_deg AS (SELECT user_id, count(*) AS d FROM a_inter GROUP BY user_id),
a_pop AS (SELECT movie_id, count(*) AS n FROM a_inter GROUP BY movie_id),
a_co AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(1.0 / ln(1 + a_deg.d)) AS weight, count(*) AS support
  FROM a_inter a JOIN a_inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN a_deg ON a_deg.user_id = a.user_id
  GROUP BY 1, 2),
a_sim AS (
  SELECT c.src_id, c.dst_id, c.weight / sqrt(ps.n * pd.n) AS sim, c.support
  FROM a_co c JOIN a_pop ps ON ps.movie_id = c.src_id JOIN a_pop pd ON pd.movie_id = c.dst_id),
a_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM a_sim) WHERE rank <= 10),
a_scores AS (
  SELECT i.user_id, nb.src_id AS movie_id, sum(nb.sim) AS score
  FROM a_nb nb JOIN a_inter i ON i.movie_id = nb.dst_id GROUP BY 1, 2),
a_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM a_scores s WHERE NOT EXISTS (
      SELECT 1 FROM a_inter i WHERE i.user_id = s.user_id AND i.movie_id = s.movie_id))
  WHERE rank <= 10),
a_train_users AS (SELECT DISTINCT user_id FROM rtrain),
a_hits AS (SELECT count(*) AS h FROM a_recs r
  WHERE EXISTS (SELECT 1 FROM rtest t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
a_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM rtest) t
  WHERE t.user_id IN (SELECT user_id FROM a_train_users)),
a_nusers AS (SELECT count(*) AS n FROM a_train_users),
a_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM a_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM rtrain) AS train_movies),
a_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM rtrain GROUP BY 1),
a_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM a_recs r
  LEFT JOIN a_trainpop tp ON tp.movie_id = r.movie_id),
a_report AS (
  SELECT CASE WHEN a_ntest.n = 0 THEN NULL ELSE a_hits.h / a_ntest.n END AS recall,
         CASE WHEN a_nusers.n = 0 THEN NULL ELSE a_hits.h / (10 * a_nusers.n) END AS precision,
         CASE WHEN a_cov.train_movies = 0 THEN NULL ELSE a_cov.rec_movies / a_cov.train_movies END AS coverage,
         a_popm.popularity
  FROM a_hits, a_ntest, a_nusers, a_cov, a_popm),
b_rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM rtrain
  WHERE rating IS NOT NULL GROUP BY 1, 2),
b_hist AS (
  SELECT * FROM b_rated WHERE user_id IN (
    SELECT user_id FROM b_rated GROUP BY user_id HAVING count(*) >= 2)),
b_sums AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
         sum(b.rating * b.rating) AS syy, count(*) AS support
  FROM b_hist a JOIN b_hist b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2),
b_sim AS (
  SELECT src_id, dst_id,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS sim,
         support FROM b_sums),
b_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM b_sim) WHERE rank <= 10),
b_wsum AS (
  SELECT r.user_id, nb.dst_id AS movie_id, sum(nb.sim * r.rating) AS num, sum(nb.sim) AS den
  FROM b_nb nb JOIN b_rated r ON r.movie_id = nb.src_id GROUP BY 1, 2),
b_scores AS (SELECT user_id, movie_id, num / den AS score FROM b_wsum WHERE den <> 0),
b_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM b_scores s WHERE NOT EXISTS (SELECT 1 FROM rtrain x
      WHERE x.user_id = s.user_id AND x.movie_id = s.movie_id)) WHERE rank <= 10),
b_train_users AS (SELECT DISTINCT user_id FROM rtrain),
b_hits AS (SELECT count(*) AS h FROM b_recs r
  WHERE EXISTS (SELECT 1 FROM rtest t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
b_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM rtest) t
  WHERE t.user_id IN (SELECT user_id FROM b_train_users)),
b_nusers AS (SELECT count(*) AS n FROM b_train_users),
b_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM b_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM rtrain) AS train_movies),
b_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM rtrain GROUP BY 1),
b_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM b_recs r
  LEFT JOIN b_trainpop tp ON tp.movie_id = r.movie_id),
b_report AS (
  SELECT CASE WHEN b_ntest.n = 0 THEN NULL ELSE b_hits.h / b_ntest.n END AS recall,
         CASE WHEN b_nusers.n = 0 THEN NULL ELSE b_hits.h / (10 * b_nusers.n) END AS precision,
         CASE WHEN b_cov.train_movies = 0 THEN NULL ELSE b_cov.rec_movies / b_cov.train_movies END AS coverage,
         b_popm.popularity
  FROM b_hits, b_ntest, b_nusers, b_cov, b_popm),
c_rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM rtrain
  WHERE rating IS NOT NULL GROUP BY 1, 2),
c_norms AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM c_rated GROUP BY 1),
c_dots AS (
  SELECT a.user_id AS src_id, b.user_id AS dst_id, sum(a.rating * b.rating) AS dot, count(*) AS support
  FROM c_rated a JOIN c_rated b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
  GROUP BY 1, 2),
c_sim AS (
  SELECT d.src_id, d.dst_id,
         CASE WHEN ns.norm * nd.norm = 0 THEN 0.0 ELSE d.dot / (ns.norm * nd.norm) END AS sim, d.support
  FROM c_dots d JOIN c_norms ns ON ns.user_id = d.src_id JOIN c_norms nd ON nd.user_id = d.dst_id),
c_nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM c_sim) WHERE rank <= 10),
c_scores AS (
  SELECT nb.src_id AS user_id, r.movie_id, sum(nb.sim * r.rating) AS score
  FROM c_nb nb JOIN c_rated r ON r.user_id = nb.dst_id GROUP BY 1, 2),
c_recs AS (
  SELECT user_id, movie_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM c_scores s WHERE NOT EXISTS (SELECT 1 FROM rtrain x
      WHERE x.user_id = s.user_id AND x.movie_id = s.movie_id))
  WHERE rank <= 10),
c_train_users AS (SELECT DISTINCT user_id FROM rtrain),
c_hits AS (SELECT count(*) AS h FROM c_recs r
  WHERE EXISTS (SELECT 1 FROM rtest t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)),
c_ntest AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM rtest) t
  WHERE t.user_id IN (SELECT user_id FROM c_train_users)),
c_nusers AS (SELECT count(*) AS n FROM c_train_users),
c_cov AS (SELECT (SELECT count(DISTINCT movie_id) FROM c_recs) AS rec_movies,
                 (SELECT count(DISTINCT movie_id) FROM rtrain) AS train_movies),
c_trainpop AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM rtrain GROUP BY 1),
c_popm AS (SELECT avg(ln(1 + coalesce(tp.n, 0))) AS popularity FROM c_recs r
  LEFT JOIN c_trainpop tp ON tp.movie_id = r.movie_id),
c_report AS (
  SELECT CASE WHEN c_ntest.n = 0 THEN NULL ELSE c_hits.h / c_ntest.n END AS recall,
         CASE WHEN c_nusers.n = 0 THEN NULL ELSE c_hits.h / (10 * c_nusers.n) END AS precision,
         CASE WHEN c_cov.train_movies = 0 THEN NULL ELSE c_cov.rec_movies / c_cov.train_movies END AS coverage,
         c_popm.popularity
  FROM c_hits, c_ntest, c_nusers, c_cov, c_popm)
SELECT 'item_implicit' AS recommender, * FROM a_report
UNION ALL SELECT 'item_weighted', * FROM b_report
UNION ALL SELECT 'user_based', * FROM c_report
