WITH m AS ({merged})
SELECT title, count(*) AS count FROM m WHERE title IS NOT NULL GROUP BY title
