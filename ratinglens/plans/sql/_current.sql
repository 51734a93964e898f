-- Latest event per user and movie over the log and the valid topic messages (shared fragment).
WITH c AS ({checked_events}),
ev AS (SELECT userId, movieId, CAST(rating AS DOUBLE) AS rating, timestamp FROM rating_log
       UNION ALL
       SELECT userId, movieId, rating, timestamp FROM c WHERE base_reason IS NULL)
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
FROM ev GROUP BY userId, movieId
