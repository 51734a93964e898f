-- Search titles on visited recommendation pages that the poster cache does not have.
WITH shown AS (
  SELECT DISTINCT v.visitId, v.userId, e.movieId, trim(split_part(c.title, '(', 1), ' ') AS search_title
  FROM page_visits v JOIN ({store_entries}) e ON e.storeKey = 'user:' || CAST(v.userId AS VARCHAR)
  JOIN movie_catalog c ON c.movieId = e.movieId
  WHERE v.userId IS NOT NULL)
SELECT row_number() OVER (ORDER BY count(DISTINCT visitId) DESC, search_title) AS rank, search_title,
       count(DISTINCT visitId) AS visits, count(DISTINCT userId) AS visitors, count(DISTINCT movieId) AS movies
FROM shown WHERE search_title NOT IN (SELECT searchTitle FROM poster_cache)
GROUP BY search_title
