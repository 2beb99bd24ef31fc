-- Each user's ascending distinct movies and their count.
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies,
            count(DISTINCT movie_id) AS n_movies FROM ratings GROUP BY user_id
