-- One row per distinct catalog line and genre piece.
SELECT movieId, title, unnest(string_split(genres, '|')) AS genre
FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
WHERE genres IS NOT NULL
