SELECT count(*) AS total_ratings FROM rating_history
