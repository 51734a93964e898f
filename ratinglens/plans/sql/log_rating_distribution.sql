SELECT CAST(rating AS DOUBLE) AS rating, count(*) AS count FROM rating_log GROUP BY 1
