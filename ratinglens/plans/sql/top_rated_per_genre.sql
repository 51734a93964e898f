-- For every offered genre, its ten best-rated titles by substring match.
WITH m AS ({merged}),
offered AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre
            FROM movie_catalog WHERE genres IS NOT NULL),
g AS (SELECT o.genre, m.title,
             avg(CASE WHEN isnan(m.rating) THEN NULL ELSE m.rating END) AS avg_rating,
             count(*) AS rating_count
      FROM m JOIN offered o ON contains(m.genres, o.genre)
      WHERE o.genre <> '' AND m.title IS NOT NULL
      GROUP BY o.genre, m.title)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, title) AS INTEGER) AS rank,
       title, avg_rating, rating_count
FROM g WHERE avg_rating IS NOT NULL
QUALIFY rank <= 10
