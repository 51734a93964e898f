-- Rating volume and mean rating per distinct genre piece of the rated movies.
WITH pm AS (SELECT movieId, count(*) AS rating_count,
                   sum(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS s,
                   count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS k
            FROM rating_history WHERE movieId IS NOT NULL GROUP BY movieId),
g AS (SELECT DISTINCT movieId, genre FROM (
        SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre
        FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog) WHERE genres IS NOT NULL)
      WHERE genre <> '')
SELECT g.genre, count(DISTINCT pm.movieId) AS movies, sum(pm.rating_count) AS rating_count,
       CASE WHEN sum(pm.k) > 0 THEN sum(pm.s) / sum(pm.k) END AS avg_rating
FROM pm JOIN g ON pm.movieId = g.movieId GROUP BY g.genre
