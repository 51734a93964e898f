-- Ten movies with the most distinct users per day of the event's own time, for
-- events at most 30 days old and not from the future when appended.
SELECT day, CAST(rank AS INTEGER) AS rank, movieId, users FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY users DESC, movieId) AS rank FROM (
    SELECT CAST(make_timestamp(e.timestamp * 1000000) AS DATE) AS day, e.movieId, count(DISTINCT e.userId) AS users
    FROM ({checked_events}) e JOIN (SELECT DISTINCT "partition", "offset", epoch_us(timestamp) AS appended FROM rating_stream) s
      ON e."partition" = s."partition" AND e."offset" = s."offset"
    WHERE e.base_reason IS NULL AND e.timestamp < 100000000000 AND e.timestamp > -100000000000
      AND e.timestamp * 1000000 <= appended AND e.timestamp * 1000000 >= appended - 2592000000000
    GROUP BY ALL))
WHERE rank <= 10
