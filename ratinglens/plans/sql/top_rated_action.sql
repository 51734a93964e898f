-- The ten best-rated titles whose genres contain Action, at least ten rows each.
WITH m AS ({merged}),
g AS (SELECT title, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating,
             count(*) AS rating_count
      FROM m WHERE title IS NOT NULL AND contains(genres, 'Action')
      GROUP BY title HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, title) AS INTEGER) AS rank,
       title, avg_rating, rating_count
FROM g QUALIFY rank <= 10
