-- Distinct users per movie.
SELECT movie_id, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY movie_id
