-- Served rows with their catalog title; untitled movies dropped.
WITH catalog AS (
  SELECT movie_id,
         max(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title,
         list_sort(list_distinct(flatten(list(list_filter(string_split(genres, '|'),
                   lambda g: g <> '(no genres listed)'))))) AS genres
  FROM movies GROUP BY movie_id)
SELECT r.user_id, r.movie_id, r.position, r.algo, r.served_at, c.title
FROM rec_lists r JOIN catalog c ON c.movie_id = r.movie_id WHERE c.title IS NOT NULL
