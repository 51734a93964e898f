-- The cleaned log with the lowest id of all that share a title, directly or over others.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT x.movieId AS a, y.movieId AS b FROM movie_catalog x JOIN movie_catalog y ON x.title = y.title),
reach AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
one AS (SELECT a AS movieId, min(b) AS new_id FROM reach GROUP BY a)
SELECT userId, coalesce(new_id, movieId) AS movieId, arg_max(rating, (timestamp, rating)) AS rating,
       max(timestamp) AS timestamp, count(DISTINCT movieId) AS old_ids
FROM ({cleaned_log}) LEFT JOIN one USING (movieId)
GROUP BY userId, coalesce(new_id, movieId)
