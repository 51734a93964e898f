-- Mean rating and row count per title with at least ten rows.
WITH m AS ({merged})
SELECT title, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating,
       count(*) AS rating_count
FROM m WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 10
