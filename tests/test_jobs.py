"""Queries without plain-SQL answers: approximations, round trips, streams, models."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ratinglens.operators import cleaning
from ratinglens.plans import jobs, queries
from ratinglens.sources import tables as t
from ratinglens.sources.rating_log import MissingRatingLog, read_rating_log

from compare import duck


def _rank_within(values, v, target, tol):
    # With tied values a value covers the ranks (count below, count at or below].
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - tol <= target <= at_or_below + tol and v in set(values)


def test_rating_statistics_median(spark, sf001):
    row = queries.rating_statistics(spark, sf001).first()
    con = duck(sf001)
    vals = [r[0] for r in con.execute(
        "SELECT rating FROM rating_history WHERE rating IS NOT NULL AND NOT isnan(rating)").fetchall()]
    n = len(vals)
    assert _rank_within(vals, row.median_rating, n / 2, 0.001 * n)
    mn, mx, total = con.execute(
        "SELECT min(rating) FILTER (WHERE NOT isnan(rating)), max(rating) FILTER (WHERE NOT isnan(rating)), "
        "count(*) FROM rating_history").fetchone()
    assert (row.min_rating, row.max_rating, row.total_count) == (mn, mx, total)


def test_approximations(spark, sf001):
    con = duck(sf001)
    exact = con.execute("SELECT count(DISTINCT userId) FROM rating_history").fetchone()[0]
    approx = queries.approx_total_users(spark, sf001).first().approx_users
    assert abs(approx - exact) <= 0.05 * exact
    q = queries.approx_timestamp_quantiles(spark, sf001).first()
    ts = [r[0] for r in con.execute(
        "SELECT timestamp FROM rating_history WHERE timestamp IS NOT NULL").fetchall()]
    assert q.n == len(ts)
    for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        assert _rank_within(ts, v, p * q.n, 0.001 * q.n)


def test_few_users_counted_exactly(spark):
    df = spark.createDataFrame([(i % 37,) for i in range(500)], "userId bigint")
    from ratinglens.operators.profiling import approx_distinct
    assert approx_distinct(df, "userId") == 37


def test_submissions_cover_every_post(spark, sf001):
    accepted = queries.submit_ratings(spark, sf001)
    rejects = queries.submission_rejects(spark, sf001)
    posts = t.rating_submissions(spark, sf001)
    ids = [r.submissionId for r in accepted.select("submissionId").collect()] + \
          [r.submissionId for r in rejects.select("submissionId").collect()]
    assert sorted(ids) == sorted(r.submissionId for r in posts.select("submissionId").collect())
    for row in accepted.limit(50).collect():
        event = json.loads(row.event)
        assert event == {"userId": row.userId, "movieId": row.movieId,
                         "rating": row.rating, "timestamp": row.timestamp}
        assert 1 <= row.userId <= 9999


def test_reports_round_trip(spark, sf001, scratch):
    catalog = t.movie_catalog(spark, sf001)
    ratings = t.rating_history(spark, sf001)
    first = jobs.run_reports(catalog, ratings, scratch).collect()
    again = jobs.run_reports(catalog, ratings, scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    rows = {}
    for r in first:
        rows.setdefault(r.report, {})[r.row_index] = json.loads(r.row_json)
    assert set(rows) == set(jobs.REPORT_ORDER)
    # Every report equals the standalone query, in the report's row order.
    standalone = {
        "total_movies": (queries.total_movies, None), "total_users": (queries.total_users, None),
        "total_ratings": (queries.total_ratings, None), "top_genres": (queries.top_genres, "rank"),
        "top_years": (queries.top_years, "rank"),
        "top_rated_action": (queries.top_rated_action, "rank"),
        "avg_rating_by_year": (queries.avg_rating_by_year, "year"),
        "rating_distribution": (queries.rating_distribution, F.col("rating").asc_nulls_first()),
    }
    for name, (fn, order) in standalone.items():
        df = fn(spark, sf001)
        want = [r.asDict() for r in (df.orderBy(order) if order is not None else df).collect()]
        got = [rows[name][i] for i in range(len(rows.get(name, {})))]
        assert len(got) == len(want), name
        for g, w in zip(got, want):
            assert g.keys() == w.keys(), name
            for k in w:
                if isinstance(w[k], float):
                    assert g[k] == pytest.approx(w[k], rel=1e-9), (name, k)
                else:
                    assert g[k] == w[k], (name, k)
    stats = rows["rating_statistics"][0]
    ref = queries.rating_statistics(spark, sf001).first()
    assert (stats["min_rating"], stats["max_rating"], stats["total_count"]) == \
        (ref.min_rating, ref.max_rating, ref.total_count)
    assert stats["mean_rating"] == pytest.approx(ref.mean_rating, rel=1e-9)
    vals = [r.rating for r in ratings.where("rating IS NOT NULL AND NOT isnan(rating)").collect()]
    assert _rank_within(vals, stats["median_rating"], len(vals) / 2, 0.001 * len(vals))
    part = [os.path.join(scratch, "top_genres", f) for f in
            os.listdir(os.path.join(scratch, "top_genres")) if f.startswith("part-")][0]
    doc = json.load(open(part))
    assert doc["columns"] == ["rank", "genre", "count"] and doc["index"][0] == 0
    # The documents are what pandas reads with the split layout.
    import pandas as pd
    frame = pd.read_json(part, orient="split")
    assert list(frame.columns) == ["rank", "genre", "count"]
    assert frame["genre"].tolist() == [r.genre for r in
                                       queries.top_genres(spark, sf001).orderBy("rank").collect()]


def _split_topic(src: str, folder: str, pieces: int) -> None:
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + pieces - 1) // pieces
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_refresh_and_refit(spark, sf001, scratch):
    log = read_rating_log(spark, t.table_path(sf001, "rating_log"))
    result = jobs.refresh_recommendations(log, os.path.join(scratch, "m"), os.path.join(scratch, "s"))
    recs = result.recommendations
    cleaned = cleaning.dedup_latest(log)
    assert recs.join(cleaned, ["userId", "movieId"]).count() == 0
    assert recs.groupBy("userId").count().where("count > 10").count() == 0
    assert result.rmse is None or result.rmse > 0
    stored = spark.read.parquet(os.path.join(scratch, "s")).count()
    assert stored == recs.select("userId").distinct().count()
    refit = jobs.refresh_recommendations(log, os.path.join(scratch, "m2"),
                                         os.path.join(scratch, "s2"), refit=True)
    movies = cleaned.select("movieId").distinct().count()
    per_user = cleaned.groupBy("userId").agg(F.count("*").alias("rated"))
    got = refit.recommendations.groupBy("userId").agg(F.count("*").alias("n"))
    check = per_user.join(got, "userId", "left").select(
        "userId", F.least(F.lit(10), F.lit(movies) - F.col("rated")).alias("want"),
        F.coalesce("n", F.lit(0)).alias("n"))
    assert check.where("want <> n").count() == 0


def test_missing_log_is_named(spark, scratch):
    missing = os.path.join(scratch, "no-log-here")
    with pytest.raises(MissingRatingLog, match="no-log-here"):
        read_rating_log(spark, missing)
    from ratinglens.sources.rating_log import EmptyRatingLog
    hollow = os.path.join(scratch, "hollow-log")
    os.makedirs(hollow)
    with pytest.raises(EmptyRatingLog, match="hollow-log"):
        read_rating_log(spark, hollow)
    empty = spark.createDataFrame([], "userId bigint, movieId bigint, rating float, timestamp bigint")
    with pytest.raises(ValueError):
        jobs.refresh_recommendations(empty, os.path.join(scratch, "m"), os.path.join(scratch, "s"))


def test_stale_keys_expire_in_external_store(spark, sf001, scratch):
    from ratinglens.sources.store import expire_store_keys
    sent_file = os.path.join(scratch, "expired.txt")

    # A stand-in for a key-value client: it records which keys it expires.
    class FakePipeline:
        def __init__(self):
            self.pending = []

        def expire(self, key, seconds):
            self.pending.append(f"expire\t{key}\t{seconds}")

        def delete(self, key):
            self.pending.append(f"delete\t{key}")

        def execute(self):
            with open(sent_file, "a") as f:
                f.write("".join(line + "\n" for line in self.pending))
            self.pending = []

    class FakeClient:
        def pipeline(self):
            return FakePipeline()

    stale = queries.stale_store_keys(spark, sf001)
    expire_store_keys(stale, FakeClient, ttl_seconds=60, batch_size=3)
    lines = open(sent_file).read().splitlines()
    assert sorted(line.split("\t")[1] for line in lines) == sorted(r.storeKey for r in stale.collect())
    assert all(line.startswith("expire") and line.endswith("\t60") for line in lines)
