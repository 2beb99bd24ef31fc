-- Per algorithm: lists, rows, later-rated hits, precision, movies.
WITH flagged AS (
  SELECT r.*, EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = r.user_id AND x.movie_id = r.movie_id
                      AND x.rated_at > r.served_at) AS hit
  FROM rec_lists r)
SELECT algo, count(DISTINCT (user_id, served_at)) AS n_lists, count(*) AS n_recs,
       count(*) FILTER (WHERE hit) AS n_hits, count(*) FILTER (WHERE hit) / count(*) AS precision,
       count(DISTINCT movie_id) AS n_movies
FROM flagged GROUP BY algo
