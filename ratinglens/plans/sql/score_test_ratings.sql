-- Held-out rows scored with the fixed factors.
SELECT userId, movieId, rating, {fixed_score} AS prediction
FROM ({split}) WHERE part = 'test'
