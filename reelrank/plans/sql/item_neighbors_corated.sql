-- Top-3 co-rated cosine neighbours per movie.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2),
hist AS (
  SELECT * FROM rated WHERE user_id IN (
    SELECT user_id FROM rated GROUP BY user_id HAVING count(*) >= 2)),
sums AS (
  SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
         sum(b.rating * b.rating) AS syy, count(*) AS support
  FROM hist a JOIN hist b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2),
sim AS (
  SELECT src_id, dst_id,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS sim,
         support FROM sums),
nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(sim, 9) DESC, dst_id) AS rank
    FROM sim) WHERE rank <= 3)
SELECT src_id, dst_id, sim, support, rank FROM nb
