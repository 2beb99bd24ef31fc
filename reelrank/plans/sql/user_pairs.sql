-- Pairs of users who rated one movie, with both averaged ratings.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT a.movie_id, a.user_id AS src_id, b.user_id AS dst_id, a.rating AS src_rating, b.rating AS dst_rating
FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
