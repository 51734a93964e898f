-- Distinct catalog lines with both year rules, search key and genre list.
SELECT movieId, title, genres,
  CASE WHEN length(title) >= 5
        AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
       THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year,
  CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year_first,
  trim(split_part(title, '(', 1), ' ') AS search_title,
  CASE WHEN genres IS NOT NULL THEN string_split(genres, '|') END AS genre_list
FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
