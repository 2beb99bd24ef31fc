-- Each user's ten highest averaged ratings.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT user_id, movie_id, rating, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank FROM rated)
WHERE rank <= 10
