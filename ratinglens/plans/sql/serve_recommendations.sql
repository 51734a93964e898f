-- Every visit with the visitor's stored list, titles and posters.
WITH e AS (SELECT storeKey, position, movieId, score FROM ({store_entries}) WHERE movieId IS NOT NULL),
f AS (SELECT storeKey, movieId, min(position) AS position, arg_min(score, position) AS score
      FROM e GROUP BY storeKey, movieId),
lines AS (SELECT DISTINCT movieId, title FROM movie_catalog),
best AS (SELECT searchTitle, arg_max(response, (fetchedAt, poster)) AS response,
                arg_max(poster, (fetchedAt, poster)) AS poster
         FROM poster_cache GROUP BY searchTitle),
shown AS (SELECT f.storeKey, f.position, f.movieId, f.score, l.title,
                 CASE WHEN b.response = 'True' AND b.poster IS NOT NULL AND b.poster <> 'N/A'
                      THEN b.poster ELSE 'assets/placeholder.png' END AS poster
          FROM f JOIN lines l ON f.movieId = l.movieId
          LEFT JOIN best b ON trim(split_part(l.title, '(', 1), ' ') = b.searchTitle)
SELECT v.visitId, v.userId, CAST(s.position AS INTEGER) AS rank, s.movieId, s.score, s.title, s.poster
FROM page_visits v JOIN shown s ON s.storeKey = 'user:' || CAST(v.userId AS VARCHAR)
WHERE v.userId IS NOT NULL
