-- Dense ratings of movies 0..9 per user, 0.0 when unrated.
WITH rated AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT user_id, coalesce(max(rating) FILTER (WHERE movie_id = 0), 0.0) AS r0, coalesce(max(rating) FILTER (WHERE movie_id = 1), 0.0) AS r1, coalesce(max(rating) FILTER (WHERE movie_id = 2), 0.0) AS r2, coalesce(max(rating) FILTER (WHERE movie_id = 3), 0.0) AS r3, coalesce(max(rating) FILTER (WHERE movie_id = 4), 0.0) AS r4, coalesce(max(rating) FILTER (WHERE movie_id = 5), 0.0) AS r5, coalesce(max(rating) FILTER (WHERE movie_id = 6), 0.0) AS r6, coalesce(max(rating) FILTER (WHERE movie_id = 7), 0.0) AS r7, coalesce(max(rating) FILTER (WHERE movie_id = 8), 0.0) AS r8, coalesce(max(rating) FILTER (WHERE movie_id = 9), 0.0) AS r9
FROM rated GROUP BY user_id
