WITH c AS ({checked_events})
SELECT "partition", "offset", raw, base_reason AS reason FROM c WHERE base_reason IS NOT NULL
