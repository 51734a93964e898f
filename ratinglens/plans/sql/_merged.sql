-- Every rating with title, genres and suffix-rule year of its catalog lines (shared fragment).
SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres, m.year
FROM rating_history r
LEFT JOIN ({catalog_year}) m ON r.movieId = m.movieId
