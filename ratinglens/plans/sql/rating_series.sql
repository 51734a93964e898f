-- The merged view's rating against its position in key order.
WITH m AS ({merged})
SELECT row_number() OVER (ORDER BY userId NULLS FIRST, movieId NULLS FIRST,
                                   timestamp NULLS FIRST, rating NULLS FIRST) AS position,
       rating AS value
FROM m
