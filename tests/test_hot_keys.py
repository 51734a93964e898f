"""Results stay exact when one user or one movie holds a third of all rows."""

import random

from pyspark.sql import functions as F

from ratinglens.operators import cleaning, reports


def _skewed_log(spark):
    # Made-up ratings: user 7 and movie 1 each take about a third of the rows,
    # with re-ratings and exact repeats of the hot pair.
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            user, movie = 7, rng.randint(1, 400)
        elif i % 3 == 1:
            user, movie = rng.randint(1, 300), 1
        else:
            user, movie = rng.randint(1, 300), rng.randint(1, 400)
        rows.append((user, movie, float(rng.randint(2, 10)) / 2, 1_600_000_000 + i))
    rows += [(7, 1, 5.0, 1_700_000_000)] * 50
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating float, timestamp bigint")


def _brute_force_top(cleaned_rows, n):
    users = {r[0] for r in cleaned_rows}
    movies = {r[1] for r in cleaned_rows}
    rated = {(r[0], r[1]) for r in cleaned_rows}
    out = {}
    for u in users:
        cands = [(-((u % 3 + 1) * (m % 7) + (u % 5) * (m % 4 + 1) + (m % 11)), m)
                 for m in movies if (u, m) not in rated]
        out[u] = [m for _, m in sorted(cands)[:n]]
    return out


def test_hot_pair_dedup_and_merge(spark):
    log = _skewed_log(spark)
    cleaned = cleaning.dedup_latest(log)
    hot = cleaned.where("userId = 7 AND movieId = 1").collect()
    assert len(hot) == 1 and hot[0].timestamp == 1_700_000_000
    catalog = spark.createDataFrame([(m, f"Movie {m} (2001)", "Drama") for m in range(1, 401)],
                                    "movieId bigint, title string, genres string")
    merged = reports.merge_ratings(log.withColumn("rating", F.col("rating").cast("double")),
                                   catalog, max_broadcast_rows=10)
    assert merged.count() == log.count()
    per_title = {r.title: r.rating_count for r in reports.title_ratings(merged, 1).collect()}
    assert per_title["Movie 1 (2001)"] == log.where("movieId = 1").count()
