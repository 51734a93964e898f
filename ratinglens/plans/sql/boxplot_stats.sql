-- Quartiles, whiskers within 1.5 IQR, outlier count and n of the ratings.
WITH vals AS (SELECT rating AS v FROM rating_history WHERE rating IS NOT NULL AND NOT isnan(rating)),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, count(*) AS n FROM vals),
w AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker
      FROM vals, q)
SELECT q1, median, q3, q3 - q1 AS iqr, low_whisker, high_whisker,
       (SELECT count(*) FROM vals WHERE v < low_whisker OR v > high_whisker) AS outliers, n
FROM q, w
