-- Every distinct catalog line with its cached poster or the placeholder.
WITH lines AS (
  SELECT DISTINCT movieId, title, trim(split_part(title, '(', 1), ' ') AS search_title
  FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)),
best AS (
  SELECT searchTitle,
         arg_max(response, (fetchedAt, poster)) AS response,
         arg_max(poster, (fetchedAt, poster)) AS poster
  FROM poster_cache GROUP BY searchTitle)
SELECT l.movieId, l.title, l.search_title,
       CASE WHEN b.response = 'True' AND b.poster IS NOT NULL AND b.poster <> 'N/A'
            THEN b.poster ELSE 'assets/placeholder.png' END AS poster
FROM lines l LEFT JOIN best b ON l.search_title = b.searchTitle
