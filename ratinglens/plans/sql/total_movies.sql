SELECT count(*) AS total_movies FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
