"""Profiling operators against pandas and NumPy computing the same figures in memory."""

import math

import numpy as np
import pytest

from ratinglens.plans import queries

COLUMNS = ["userId", "movieId", "rating", "timestamp", "year"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in this data folder")
    return path


@pytest.fixture(scope="module")
def merged_pandas(spark, folder):
    pdf = queries.merge_ratings(spark, folder).toPandas()
    for c in COLUMNS:
        pdf[c] = pdf[c].astype("float64")
    return pdf


def test_describe_matches_pandas(spark, folder, merged_pandas):
    want = merged_pandas[COLUMNS].describe()
    for r in queries.describe_numeric(spark, folder).collect():
        col = want[r.column]
        assert r["count"] == col["count"]
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"),
                             ("q50", "50%"), ("q75", "75%"), ("max", "max")):
            assert r[ours] == pytest.approx(col[theirs], rel=1e-9), (r.column, ours)


def test_correlations_match_pandas(spark, folder, merged_pandas):
    want = merged_pandas[COLUMNS].corr()
    for r in queries.correlation_matrix(spark, folder).collect():
        expected = want.loc[r.x, r.y]
        if math.isnan(expected):
            assert r.corr is None
        else:
            assert r.corr == pytest.approx(expected, rel=1e-9, abs=1e-12), (r.x, r.y)


def _history_ratings(spark, folder):
    from ratinglens.sources import tables as t
    pdf = t.rating_history(spark, folder).select("rating").toPandas()
    return pdf["rating"].astype("float64").dropna().to_numpy()


def test_histograms_match_numpy(spark, folder, merged_pandas):
    # The rating histogram covers the ratings file; the timestamp one the merged view.
    ratings = _history_ratings(spark, folder)
    counts, edges = np.histogram(ratings, bins=10)
    got = queries.rating_histogram(spark, folder).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()
    assert [r.lo for r in got] == pytest.approx(edges[:-1].tolist())
    stamps = merged_pandas["timestamp"].dropna().to_numpy()
    counts, _ = np.histogram(stamps, bins=20)
    got = queries.timestamp_histogram(spark, folder).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()


def test_boxplot_matches_numpy(spark, folder):
    v = _history_ratings(spark, folder)
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    iqr = q3 - q1
    inside = v[(v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)]
    got = queries.boxplot_stats(spark, folder).first()
    assert (got.q1, got.median, got.q3) == pytest.approx((q1, med, q3))
    assert (got.low_whisker, got.high_whisker) == (inside.min(), inside.max())
    assert got.outliers == len(v) - len(inside) and got.n == len(v)


def test_value_counts_match_pandas(spark, folder, merged_pandas):
    want = merged_pandas["title"].value_counts()
    got = {r.title: r["count"] for r in queries.title_value_counts(spark, folder).collect()}
    assert got == want.to_dict()
    top = queries.top_genre_strings(spark, folder).orderBy("rank").collect()
    counts = merged_pandas["genres"].value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r.genres, r["count"]) for r in top] == ranked
