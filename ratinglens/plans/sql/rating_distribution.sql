-- Rows per rating value; NULL and NaN share the NULL group.
SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, count(*) AS count
FROM rating_history GROUP BY 1
