-- One row per entry of every user list.
SELECT TRY_CAST(substr(storeKey, 6) AS BIGINT) AS userId, CAST(position AS INTEGER) AS position,
       movieId, score
FROM ({store_entries})
WHERE regexp_full_match(storeKey, 'user:-?[0-9]+') AND TRY_CAST(substr(storeKey, 6) AS BIGINT) IS NOT NULL
