-- Distinct users and movies overall and per side of the mod-5 holdout.
WITH rated AS (
  SELECT user_id, movie_id,
         CASE WHEN (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT + 1) % 5 = 0
              THEN 'test' ELSE 'train' END AS split
  FROM ratings WHERE rating IS NOT NULL)
SELECT 'total' AS split, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM rated
UNION ALL
SELECT s.split, count(DISTINCT r.user_id), count(DISTINCT r.movie_id)
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN rated r ON r.split = s.split GROUP BY s.split
