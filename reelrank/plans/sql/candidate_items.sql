-- Movies co-occurring with any of the user's movies.
WITH inter AS (SELECT DISTINCT user_id, movie_id FROM ratings),
edges AS (SELECT DISTINCT a.movie_id AS src_id, b.movie_id AS dst_id
          FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id)
SELECT DISTINCT i.user_id, e.dst_id AS movie_id FROM inter i JOIN edges e ON e.src_id = i.movie_id
