-- Distinct catalog lines with the suffix-rule release year (shared fragment).
SELECT movieId, title, genres,
  CASE WHEN length(title) >= 5
        AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
       THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year
FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
