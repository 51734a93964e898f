SELECT count(DISTINCT userId) AS total_users FROM rating_history
