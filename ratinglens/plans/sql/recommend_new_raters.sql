-- Movies most often listed as similar to those that a user of the topic likes, without rated ones.
WITH current AS ({current}),
raters AS (SELECT DISTINCT userId FROM ({checked_events}) WHERE base_reason IS NULL),
scores AS (
  SELECT c.userId, s.similarMovieId AS movieId, count(*) AS score
  FROM current c JOIN raters USING (userId) JOIN ({similar}) s ON s.movieId = c.movieId
  WHERE c.rating >= 4 GROUP BY ALL)
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, score FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY score DESC, movieId) AS rank
  FROM scores ANTI JOIN current USING (userId, movieId))
WHERE rank <= 10
