-- Co-occurrence weights (inverse user frequency) and supports, both directions.
WITH inter AS (SELECT DISTINCT user_id, movie_id FROM ratings),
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
    FROM sim) WHERE rank <= 10)
SELECT src_id, dst_id, weight, support FROM co
