-- Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.
WITH m AS ({merged}),
cells AS (
  SELECT unnest(['userId', 'movieId', 'rating', 'timestamp', 'year']) AS "column",
         unnest([CAST(userId AS DOUBLE), CAST(movieId AS DOUBLE), rating,
                 CAST(timestamp AS DOUBLE), CAST(year AS DOUBLE)]) AS value
  FROM m),
clean AS (SELECT "column", value FROM cells WHERE value IS NOT NULL AND NOT isnan(value)),
names AS (SELECT unnest(['userId', 'movieId', 'rating', 'timestamp', 'year']) AS "column")
SELECT n."column", coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM names n LEFT JOIN (
  SELECT "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM clean GROUP BY "column") s ON n."column" = s."column"
