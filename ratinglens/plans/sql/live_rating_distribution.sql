WITH c AS ({checked_events})
SELECT rating, count(*) AS count FROM c WHERE base_reason IS NULL GROUP BY rating
