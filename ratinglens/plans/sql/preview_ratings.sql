-- The first ten ratings by user, movie, time and rating (NULL first, NaN after numbers).
SELECT CAST(row_number() OVER (ORDER BY userId NULLS FIRST, movieId NULLS FIRST,
                                        timestamp NULLS FIRST, rating NULLS FIRST) AS INTEGER) AS position,
       userId, movieId, rating, timestamp
FROM rating_history
QUALIFY position <= 10
