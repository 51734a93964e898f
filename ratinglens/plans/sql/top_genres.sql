-- The fifteen most common genres, ties by genre.
SELECT CAST(row_number() OVER (ORDER BY count DESC, genre) AS INTEGER) AS rank,
       genre, count
FROM (SELECT genre, count(*) AS count
      FROM (SELECT unnest(string_split(genres, '|')) AS genre
            FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog)
            WHERE genres IS NOT NULL)
      GROUP BY genre)
QUALIFY rank <= 15
