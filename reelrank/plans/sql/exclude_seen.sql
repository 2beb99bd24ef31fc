-- Served rows whose user has no ratings row for the movie.
SELECT * FROM rec_lists r WHERE NOT EXISTS (
  SELECT 1 FROM ratings x WHERE x.user_id = r.user_id AND x.movie_id = r.movie_id)
