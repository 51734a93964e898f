-- First, last, lowest and highest value of each numeric merged column in each of 1000 intervals of the rows in key order.
WITH m AS ({merged}),
p AS (SELECT *, row_number() OVER (ORDER BY userId NULLS FIRST, movieId NULLS FIRST, timestamp NULLS FIRST,
                                            rating NULLS FIRST, year NULLS FIRST) AS position FROM m),
v AS (
  SELECT name AS "column", CAST((position - 1) * 1000 // (SELECT count(*) FROM p) AS INTEGER) AS interval, position, value FROM (
    SELECT 'userId' AS name, position, CAST(userId AS DOUBLE) AS value FROM p UNION ALL
    SELECT 'movieId', position, movieId FROM p UNION ALL
    SELECT 'rating', position, rating FROM p UNION ALL
    SELECT 'timestamp', position, timestamp FROM p UNION ALL
    SELECT 'year', position, year FROM p)
  WHERE value IS NOT NULL AND NOT isnan(value))
SELECT "column", interval, position, value FROM v
QUALIFY row_number() OVER (PARTITION BY "column", interval ORDER BY position) = 1
     OR row_number() OVER (PARTITION BY "column", interval ORDER BY position DESC) = 1
     OR row_number() OVER (PARTITION BY "column", interval ORDER BY value, position) = 1
     OR row_number() OVER (PARTITION BY "column", interval ORDER BY value DESC, position) = 1
