-- Averaged ratings of users with at least two movies.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT * FROM rated WHERE user_id IN (SELECT user_id FROM rated GROUP BY 1 HAVING count(*) >= 2)
