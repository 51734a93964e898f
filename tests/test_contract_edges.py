"""Results on empty tables and on values of unexpected types."""

from ratinglens.operators import cleaning, evaluation, serving

LOG = "userId long, movieId long, rating float, timestamp long"


def test_only_integers_name_movies(spark):
    """The record is made up for the test: a text, a fraction, a boolean, a missing field and two integers."""
    value = '[{"movieId":"12","rating":5},{"movieId":13.7,"rating":4},{"movieId":true,"rating":3},{"rating":2},{"movieId":14,"rating":1.5},{"movieId":15}]'
    store = spark.createDataFrame([("user:3", value)], "storeKey string, storeValue string")
    found = sorted((r.position, r.movieId, r.score) for r in serving.decode_store(store).collect())
    assert found == [(1, None, 5.0), (2, None, 4.0), (3, None, 3.0), (4, None, 2.0), (5, 14, 1.5), (6, 15, None)]


def test_empty_log_has_figures_without_a_model(spark):
    parts = cleaning.split_ratings(cleaning.dedup_latest(spark.createDataFrame([], LOG)))
    lists = evaluation.evaluate_lists(None, parts, parts)
    assert [tuple(r) for r in lists.collect()] == [(0, None, None, None, None)]
    settings, model = evaluation.tune_als(cleaning.dedup_latest(spark.createDataFrame([], LOG)))
    assert model is None
    assert {tuple(r)[2:] for r in settings.collect()} == {(0, None, None, False)} and settings.count() == 6
