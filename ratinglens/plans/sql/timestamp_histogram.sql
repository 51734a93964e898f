-- Twenty equal-width bins of the merged view's timestamps.
WITH m AS ({merged}),
vals AS (SELECT CAST(timestamp AS DOUBLE) AS v FROM m WHERE timestamp IS NOT NULL),
{hist20}
