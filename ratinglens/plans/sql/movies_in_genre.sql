-- Distinct lines matching Action as a substring or as a whole piece.
SELECT movieId, title, genres,
       contains(genres, 'Action') AS substring_match,
       list_contains(string_split(genres, '|'), 'Action') AS token_match
FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
WHERE genres IS NOT NULL
  AND (contains(genres, 'Action') OR list_contains(string_split(genres, '|'), 'Action'))
