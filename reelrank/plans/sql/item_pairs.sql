-- Pairs of movies rated by one user, with both averaged ratings.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.movie_id AS src_id, b.movie_id AS dst_id, a.rating AS src_rating, b.rating AS dst_rating
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
