-- Pearson correlation of every ordered pair of numeric columns, pairwise complete.
WITH m AS ({merged}),
v AS (SELECT row_number() OVER () AS rid,
             CAST(userId AS DOUBLE) AS userId, CAST(movieId AS DOUBLE) AS movieId,
             CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
             CAST(timestamp AS DOUBLE) AS timestamp, CAST(year AS DOUBLE) AS year FROM m),
cells AS (SELECT rid, unnest(['userId', 'movieId', 'rating', 'timestamp', 'year']) AS name,
                 unnest([userId, movieId, rating, timestamp, year]) AS value
          FROM v),
present AS (SELECT rid, name, value FROM cells WHERE value IS NOT NULL),
agg AS (SELECT a.name AS x, b.name AS y,
               regr_sxy(b.value, a.value) AS sxy, regr_sxx(b.value, a.value) AS sxx,
               regr_syy(b.value, a.value) AS syy
        FROM present a JOIN present b ON a.rid = b.rid GROUP BY a.name, b.name),
names AS (SELECT unnest(['userId', 'movieId', 'rating', 'timestamp', 'year']) AS name)
SELECT a.name AS x, b.name AS y,
       CASE WHEN g.sxx * g.syy > 0 THEN g.sxy / sqrt(g.sxx * g.syy) END AS corr
FROM names a CROSS JOIN names b
LEFT JOIN agg g ON g.x = a.name AND g.y = b.name
