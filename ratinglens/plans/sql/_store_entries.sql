-- Entries of store records holding a JSON list of objects (shared fragment).
SELECT storeKey, pos AS position,
       TRY_CAST(json_extract_string(e, '$.movieId') AS BIGINT) AS movieId,
       TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE) AS score
FROM (SELECT storeKey, unnest(generate_series(1, CAST(json_array_length(storeValue) AS BIGINT))) AS pos,
             storeValue
      FROM rec_store
      WHERE json_valid(storeValue) AND json_type(storeValue) = 'ARRAY'
        AND list_bool_and(list_transform(CAST(json_extract(storeValue, '$[*]') AS JSON[]),
                                         lambda x: json_type(x) = 'OBJECT'))),
     LATERAL (SELECT json_extract(storeValue, '$[' || (pos - 1) || ']') AS e)
