-- Movies of the catalog without any rating, then rated movies the catalog lacks.
SELECT DISTINCT movieId, 'never_rated' AS finding, CAST(0 AS BIGINT) AS rating_count
FROM movie_catalog m WHERE NOT EXISTS (SELECT 1 FROM rating_history r WHERE r.movieId = m.movieId)
UNION ALL
SELECT movieId, 'not_in_catalog', count(*) FROM rating_history r
WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_catalog m WHERE m.movieId = r.movieId)
GROUP BY movieId
