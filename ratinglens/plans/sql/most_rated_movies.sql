-- The twenty catalog movies with the most ratings, ties by id.
WITH pm AS (SELECT movieId, count(*) AS rating_count,
                   sum(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS s,
                   count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS k
            FROM rating_history WHERE movieId IS NOT NULL GROUP BY movieId),
j AS (SELECT pm.movieId, c.title, pm.rating_count,
             CASE WHEN k > 0 THEN s / k END AS avg_rating
      FROM pm JOIN (SELECT DISTINCT movieId, title FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)) c
        ON pm.movieId = c.movieId)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movieId, title) AS INTEGER) AS rank,
       movieId, title, rating_count, avg_rating
FROM j QUALIFY rank <= 20
