-- Store keys a fresh publish from the log would not rewrite.
WITH c AS (SELECT DISTINCT userId, movieId FROM rating_log
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
             AND NOT isnan(rating) AND timestamp IS NOT NULL),
pub AS (SELECT 'user:' || CAST(userId AS VARCHAR) AS storeKey FROM c GROUP BY userId
        HAVING count(*) < (SELECT count(DISTINCT movieId) FROM c))
SELECT storeKey,
       CASE WHEN regexp_full_match(storeKey, 'user:-?[0-9]+')
                 AND TRY_CAST(substr(storeKey, 6) AS BIGINT) IS NOT NULL
            THEN 'no_longer_published' ELSE 'bad_key' END AS reason
FROM rec_store WHERE storeKey NOT IN (SELECT storeKey FROM pub)
