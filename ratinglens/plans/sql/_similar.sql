-- Ten movies with the largest share of common users for each movie with ten likes or more (shared fragment).
SELECT movieId, CAST(rank AS INTEGER) AS rank, similarMovieId, common_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similarMovieId) AS rank FROM (
    SELECT x.movieId, y.movieId AS similarMovieId, count(*) AS common_users,
           count(*) / CAST(any_value(x.likes) + any_value(y.likes) - count(*) AS DOUBLE) AS similarity
    FROM (SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS likes FROM ({cleaned_log}) WHERE rating >= 4) x
    JOIN (SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS likes FROM ({cleaned_log}) WHERE rating >= 4) y
      ON x.userId = y.userId AND x.movieId <> y.movieId
    WHERE x.likes >= 10 AND y.likes >= 10
    GROUP BY x.movieId, y.movieId))
WHERE rank <= 10
