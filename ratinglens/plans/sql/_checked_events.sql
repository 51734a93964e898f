-- Every topic message with its parsed fields and reject reason (shared fragment).
WITH t AS (SELECT "partition", "offset", decode(value) AS raw FROM rating_stream),
j AS (SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(TRY_CAST(raw AS JSON)) = 'OBJECT' END, false) AS is_obj FROM t),
f AS (SELECT *,
        CASE WHEN is_obj THEN json_type(raw, '$.userId') END AS tu,
        CASE WHEN is_obj THEN json_type(raw, '$.movieId') END AS tm,
        CASE WHEN is_obj THEN json_type(raw, '$.rating') END AS tr,
        CASE WHEN is_obj THEN json_type(raw, '$.timestamp') END AS tt,
        CASE WHEN is_obj THEN json_extract_string(raw, '$.userId') END AS su,
        CASE WHEN is_obj THEN json_extract_string(raw, '$.movieId') END AS sm,
        CASE WHEN is_obj THEN json_extract_string(raw, '$.rating') END AS sr,
        CASE WHEN is_obj THEN json_extract_string(raw, '$.timestamp') END AS st
      FROM j),
r AS (SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN tu IS NULL OR tm IS NULL OR tr IS NULL OR tt IS NULL THEN 'missing_field'
             WHEN tu = 'NULL' OR tm = 'NULL' OR tr = 'NULL' OR tt = 'NULL' THEN 'null_field'
             WHEN tu NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(su AS BIGINT) IS NULL
               OR tm NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(sm AS BIGINT) IS NULL
               OR tt NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(st AS BIGINT) IS NULL
               OR tr NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'wrong_type'
        END AS base_reason
      FROM f)
SELECT "partition", "offset", raw,
       CASE WHEN base_reason IS NULL THEN CAST(su AS BIGINT) END AS userId,
       CASE WHEN base_reason IS NULL THEN CAST(sm AS BIGINT) END AS movieId,
       CASE WHEN base_reason IS NULL THEN CAST(sr AS DOUBLE) END AS rating,
       CASE WHEN base_reason IS NULL THEN CAST(st AS BIGINT) END AS timestamp,
       base_reason
FROM r
