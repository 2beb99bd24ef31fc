-- User, movie and rating of the whitespace-separated .base lines.
WITH t AS (SELECT regexp_extract_all(line, '\S+') AS f FROM rating_lines WHERE suffix(file, '.base'))
SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating FROM t
