"""Physical plans: no Python on executors, pushdown, bounded joins and windows."""

import pytest

from ratinglens.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", [
    "top_rated_action", "top_rated_per_genre", "describe_numeric", "correlation_matrix",
    "serve_recommendations",
    "decode_rec_store", "split_ratings", "submission_rejects", "rating_series",
])
def test_no_python_on_executors(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(queries.top_rated_action(spark, sf001))
    assert "StringContains(genres,Action)" in plan
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in plan


def test_catalog_broadcast_under_bound(spark, sf001):
    plan = _plan(queries.merge_ratings(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_catalog_shuffled_above_bound(spark, sf001):
    from ratinglens.operators import reports
    from ratinglens.sources import tables as t
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = reports.merge_ratings(t.rating_history(spark, sf001), t.movie_catalog(spark, sf001),
                                       max_broadcast_rows=10)
        plan = merged._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


@pytest.mark.parametrize("name", ["top_rated_per_genre", "stale_store_keys"])
def test_no_cross_products(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_series_gathers_only_partition_totals(spark, sf001):
    # The only single-partition step is over one row per partition of the sort.
    plan = _plan(queries.rating_series(spark, sf001)).splitlines()
    gathered = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    assert len(gathered) == 1
    assert "keys=[_part" in plan[gathered[0] + 1]


def test_shuffle_fallbacks_give_the_same_rows(spark, sf001):
    from ratinglens.operators import reports, serving
    from ratinglens.sources import tables as t
    history, catalog = t.rating_history(spark, sf001), t.movie_catalog(spark, sf001)
    store, visits, posters = (t.rec_store(spark, sf001), t.page_visits(spark, sf001),
                              t.poster_cache(spark, sf001))

    def run(bound):
        merged = reports.merge_ratings(history, catalog, max_broadcast_rows=bound)
        served = serving.serve_recommendations(visits, store, catalog, posters,
                                               max_broadcast_rows=bound)
        listed = serving.recommended_movies(store, catalog, max_broadcast_rows=bound)
        return [sorted(map(repr, df.collect())) for df in (merged, served, listed)]

    broadcast = run(10**6)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = run(0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcast == shuffled
