-- Entries of visitors' lists per position, and those rated at or after the first visit.
WITH v AS (SELECT userId, epoch_us(min(visitedAt)) // 1000000 AS since FROM page_visits WHERE userId IS NOT NULL GROUP BY userId),
s AS (SELECT v.userId, since, movieId, min(position) AS position
      FROM ({store_entries}) e JOIN v ON e.storeKey = 'user:' || v.userId
      WHERE movieId IS NOT NULL GROUP BY ALL),
e AS (SELECT s.userId, s.movieId, arg_max(rating, (timestamp, rating)) AS rating
      FROM s JOIN ({checked_events}) c ON c.userId = s.userId AND c.movieId = s.movieId
      WHERE base_reason IS NULL AND timestamp >= since GROUP BY ALL)
SELECT CAST(position AS INTEGER) AS position, count(*) AS shown, count(rating) AS taken, avg(rating) AS avg_rating
FROM s LEFT JOIN e USING (userId, movieId) GROUP BY position
