-- Co-occurrence over all movies of each user, as no history cap is set; weight
-- 1/ln(1 + d(u)) with d(u) the user's number of distinct movies; support = users
-- contributing the pair.
WITH inter AS (SELECT DISTINCT user_id, movie_id FROM ratings),
kept AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS d FROM inter)
SELECT a.movie_id AS src_id, b.movie_id AS dst_id,
       sum(1.0 / ln(1 + a.d)) AS weight, count(*) AS support
FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id
