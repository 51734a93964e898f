-- The ten release years with the most movies, ties by year.
WITH m AS ({catalog_year}),
y AS (SELECT year, count(*) AS movie_count FROM m WHERE year IS NOT NULL GROUP BY year)
SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, year) AS INTEGER) AS rank,
       year, movie_count
FROM y QUALIFY rank <= 10
