SELECT DISTINCT userId FROM rating_log
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND timestamp IS NOT NULL
