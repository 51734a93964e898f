-- The first ten catalog lines by id, then title, then genres (NULL first).
SELECT CAST(row_number() OVER (ORDER BY movieId, title, genres NULLS FIRST) AS INTEGER) AS position,
       movieId, title, genres
FROM movie_catalog
QUALIFY position <= 10
