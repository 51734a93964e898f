-- Exhaustive form: every cleaned user with every cleaned movie not rated, top ten.
WITH c AS ({cleaned_log}),
u AS (SELECT DISTINCT userId FROM c),
mv AS (SELECT DISTINCT movieId FROM c),
cand AS (SELECT u.userId, mv.movieId FROM u CROSS JOIN mv
         ANTI JOIN c ON c.userId = u.userId AND c.movieId = mv.movieId)
SELECT userId, movieId, {fixed_score} AS prediction,
       CAST(row_number() OVER (PARTITION BY userId ORDER BY {fixed_score} DESC, movieId) AS INTEGER) AS rank
FROM cand QUALIFY rank <= 10
