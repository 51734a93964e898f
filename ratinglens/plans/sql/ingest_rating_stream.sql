WITH c AS ({checked_events})
SELECT userId, movieId, rating, timestamp FROM c WHERE base_reason IS NULL
