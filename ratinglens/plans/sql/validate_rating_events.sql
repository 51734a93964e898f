-- Every message checked, with the half-star range check on.
WITH c AS ({checked_events})
SELECT "partition", "offset",
       CASE WHEN reason IS NULL THEN userId END AS userId,
       CASE WHEN reason IS NULL THEN movieId END AS movieId,
       CASE WHEN reason IS NULL THEN rating END AS rating,
       CASE WHEN reason IS NULL THEN timestamp END AS timestamp,
       reason
FROM (SELECT *, coalesce(base_reason,
        CASE WHEN rating < 1.0 OR rating > 5.0 OR rating * 2 <> floor(rating * 2)
             THEN 'out_of_range' END) AS reason FROM c)
