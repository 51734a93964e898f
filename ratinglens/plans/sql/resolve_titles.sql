-- Each post's exact title mapped to the lowest catalog id with that title.
SELECT s.submissionId, s.title, c.movieId
FROM rating_submissions s
LEFT JOIN (SELECT title, min(movieId) AS movieId FROM movie_catalog GROUP BY title) c
  ON s.title = c.title
