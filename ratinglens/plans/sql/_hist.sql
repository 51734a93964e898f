-- Equal-width histogram of the non-NULL, non-NaN values v of a CTE named vals (shared fragment).
bounds AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
           FROM vals),
binned AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / {bins})) AS INTEGER), {bins} - 1) AS bin
           FROM vals, bounds),
counts AS (SELECT bin, count(*) AS count FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * ((hi - lo) / {bins}) AS lo,
       lo + (b.bin + 1) * ((hi - lo) / {bins}) AS hi, coalesce(c.count, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) b
CROSS JOIN bounds LEFT JOIN counts c ON b.bin = c.bin
