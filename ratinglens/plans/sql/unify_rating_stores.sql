-- Complete history rows and all log rows, tagged by source.
SELECT userId, movieId, rating, timestamp, 'history' AS source FROM rating_history
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND timestamp IS NOT NULL
UNION ALL
SELECT userId, movieId, CAST(rating AS DOUBLE), timestamp, 'log' FROM rating_log
