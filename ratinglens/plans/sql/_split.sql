-- The cleaned log tagged train/test by the repeatable pair hash (shared fragment).
SELECT c.*, CASE WHEN (SELECT count(*) FROM ({cleaned_log})) < 10
                   OR ((((CAST(userId AS BIGINT) * 7919 + CAST(movieId AS BIGINT) * 104729 + 42)
                        % 1000003 + 1000003) % 1000003) * 48271) % 2147483647 % 100 < 80
                 THEN 'train' ELSE 'test' END AS part
FROM ({cleaned_log}) c
