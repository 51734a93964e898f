-- Distinct catalog lines per known release year.
WITH m AS ({catalog_year})
SELECT year, count(*) AS movie_count FROM m WHERE year IS NOT NULL GROUP BY year
