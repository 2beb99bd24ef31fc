-- Distinct valid rows (rating on the half-star scale).
SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
