-- Distinct genre pieces with their 1-based position in byte order.
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position
FROM (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre
      FROM movie_catalog WHERE genres IS NOT NULL)
