-- Ordered title list per served list.
WITH catalog AS (
  SELECT movie_id,
         max(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title,
         list_sort(list_distinct(flatten(list(list_filter(string_split(genres, '|'),
                   lambda g: g <> '(no genres listed)'))))) AS genres
  FROM movies GROUP BY movie_id)
SELECT r.user_id, r.algo, r.served_at,
       coalesce(list(c.title ORDER BY r.position ASC NULLS LAST, r.movie_id, c.title)
                FILTER (WHERE c.title IS NOT NULL), []) AS titles
FROM rec_lists r LEFT JOIN catalog c ON c.movie_id = r.movie_id
GROUP BY r.user_id, r.algo, r.served_at
