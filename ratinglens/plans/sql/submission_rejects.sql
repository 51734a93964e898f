-- Form posts that cannot become events, with the first failing reason.
WITH ids AS (SELECT title, min(movieId) AS movieId FROM movie_catalog GROUP BY title),
p AS (SELECT s.submissionId, s.userId, s.title, s.rating, i.movieId
      FROM rating_submissions s LEFT JOIN ids i ON s.title = i.title),
r AS (SELECT submissionId,
        CASE WHEN userId IS NULL OR title IS NULL OR rating IS NULL THEN 'null_field'
             WHEN userId < 1 OR userId > 9999 THEN 'bad_user'
             WHEN isnan(rating) OR rating < 1.0 OR rating > 5.0 OR rating * 2 <> floor(rating * 2) THEN 'bad_rating'
             WHEN movieId IS NULL THEN 'unknown_title' END AS reason
      FROM p)
SELECT submissionId, reason FROM r WHERE reason IS NOT NULL
