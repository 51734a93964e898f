-- The rating log without NULL/NaN rows, one row per user and movie:
-- latest timestamp, then higher rating (shared fragment).
SELECT userId, movieId,
       CAST(arg_max(rating, (timestamp, rating)) AS DOUBLE) AS rating,
       max(timestamp) AS timestamp
FROM rating_log
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND timestamp IS NOT NULL
GROUP BY userId, movieId
