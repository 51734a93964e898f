-- The ten most frequent unsplit genre strings among the merged ratings.
WITH m AS ({merged}),
c AS (SELECT genres, count(*) AS count FROM m WHERE genres IS NOT NULL GROUP BY genres)
SELECT CAST(row_number() OVER (ORDER BY count DESC, genres) AS INTEGER) AS rank,
       genres, count
FROM c QUALIFY rank <= 10
