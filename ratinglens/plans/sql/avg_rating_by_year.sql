-- Mean rating and row count per release year of the rated movie.
WITH m AS ({merged})
SELECT year, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating,
       count(*) AS rating_count
FROM m WHERE year IS NOT NULL GROUP BY year
