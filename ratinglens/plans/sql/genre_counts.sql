-- Genre pieces counted over distinct catalog lines.
SELECT genre, count(*) AS count
FROM (SELECT unnest(string_split(genres, '|')) AS genre
      FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
      WHERE genres IS NOT NULL)
GROUP BY genre
