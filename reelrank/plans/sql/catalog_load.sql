-- One row per movie: greatest trimmed title and sorted distinct genres.
WITH catalog AS (
  SELECT movie_id,
         max(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title,
         list_sort(list_distinct(flatten(list(list_filter(string_split(genres, '|'),
                   lambda g: g <> '(no genres listed)'))))) AS genres
  FROM movies GROUP BY movie_id)
SELECT movie_id, title, coalesce(genres, []) AS genres FROM catalog
