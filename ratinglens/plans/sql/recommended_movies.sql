-- Catalog rows of each stored list, first occurrence of a movie only.
WITH e AS (SELECT TRY_CAST(substr(storeKey, 6) AS BIGINT) AS userId, position, movieId, score
           FROM ({store_entries})
           WHERE regexp_full_match(storeKey, 'user:-?[0-9]+') AND movieId IS NOT NULL),
f AS (SELECT userId, movieId, min(position) AS position,
             arg_min(score, position) AS score
      FROM e WHERE userId IS NOT NULL GROUP BY userId, movieId)
SELECT f.userId, CAST(f.position AS INTEGER) AS rank, f.movieId, f.score, c.title, c.genres
FROM f JOIN (SELECT DISTINCT movieId, title, genres FROM movie_catalog) c ON f.movieId = c.movieId
