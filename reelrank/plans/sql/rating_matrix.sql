-- Mean non-null rating per (user, movie).
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT * FROM rated
