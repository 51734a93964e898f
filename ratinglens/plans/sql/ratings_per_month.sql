-- Complete ratings per UTC calendar month of the rating time, per store;
-- epoch values of 1e11 and more are milliseconds, 0 or less has no month.
WITH h AS (SELECT timestamp AS t, rating AS r FROM rating_history
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
             AND NOT isnan(rating) AND timestamp IS NOT NULL),
l AS (SELECT timestamp AS t, CAST(rating AS DOUBLE) AS r FROM rating_log
      WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
        AND NOT isnan(rating) AND timestamp IS NOT NULL),
u AS (SELECT 'history' AS source, t, r FROM h UNION ALL SELECT 'log', t, r FROM l)
SELECT strftime(to_timestamp(CASE WHEN t >= 100000000000 THEN floor(t / 1000) ELSE t END), '%Y-%m') AS month,
       source, count(*) AS ratings, avg(r) AS avg_rating
FROM u WHERE t > 0 GROUP BY 1, 2
