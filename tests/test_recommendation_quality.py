"""Requests to a saved model, hits of top lists, tuning, and the text files, on rows worked out by hand."""

import pytest

from ratinglens.operators import evaluation
from ratinglens.operators.reports import query_views
from ratinglens.operators.serving import recommendation_uptake
from ratinglens.sources.text_files import load_text_files

LOG = "userId bigint, movieId bigint, rating double, timestamp bigint"


@pytest.fixture(scope="module")
def log(spark):
    # Made-up ratings: user u has not rated the movies m with (u + m) % 3 = 0.
    rows = [(u, m, float(1 + (u * m) % 5), 100) for u in range(1, 13) for m in range(1, 19) if (u + m) % 3]
    return spark.createDataFrame(rows, LOG)


def test_tuning_chooses_the_least_error(log):
    table, model = evaluation.tune_als(log, ranks=(2, 3), reg_params=(0.1, 0.3))
    rows = table.collect()
    assert len(rows) == 4 and len({row.validation_count for row in rows}) == 1
    chosen, = [row for row in rows if row.chosen]
    assert chosen.validation_rmse == min(row.validation_rmse for row in rows)
    assert model.rank == chosen.rank


def test_uptake_counts_ratings_from_the_first_visit_on(spark):
    visits = spark.sql("""SELECT * FROM VALUES (1, timestamp_seconds(100.7)), (1, timestamp_seconds(300)),
        (2, timestamp_seconds(50)), (NULL, timestamp_seconds(1)) v(userId, visitedAt)""")
    store = spark.createDataFrame([
        ("user:1", '[{"movieId": 5, "rating": 1}, {"rating": 1}, {"movieId": 5, "rating": 1}, {"movieId": 6, "rating": 1}]'),
        ("user:2", '[{"movieId": 5, "rating": 1}]'), ("user:3", '[{"movieId": 5, "rating": 1}]')], "storeKey string, storeValue string")
    events = spark.createDataFrame([(1, 5, 2.0, 100), (1, 5, 2.0, 100), (1, 6, 5.0, 99), (2, 5, 1.0, 60), (2, 5, 4.0, 70), (3, 5, 1.0, 60)], LOG)
    found = recommendation_uptake(visits, store, events).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2, 3.0), (4, 1, 0, None)]


def test_text_files_become_tables_and_views(spark, scratch):
    # Made-up lines with accents, a leading quotation mark, outer white space and empty fields.
    with open(f"{scratch}/movies.dat", "w", encoding="latin-1") as file:
        file.write('1::"Amélie" (2001)::Comedy|Romance\n2:: Café \\ ::\n2:: Café \\ ::\n')
    with open(f"{scratch}/ratings.dat", "w", encoding="latin-1") as file:
        file.write("7::1::4.3::100\n8::3::NaN::\n")
    for _ in range(2):  # a second load replaces the first
        rows = load_text_files(spark, f"{scratch}/movies.dat", f"{scratch}/ratings.dat", f"{scratch}/tables").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("movies", None, 1, None, None, '"Amélie" (2001)', "Comedy|Romance"),
        ("movies", None, 2, None, None, " Café \\ ", None), ("movies", None, 2, None, None, " Café \\ ", None),
        ("ratings", 7, 1, 4.3, 100, None, None), ("ratings", 8, 3, float("nan"), None, None, None)]))
    tables = [spark.read.parquet(f"{scratch}/tables/{name}") for name in ("movies", "ratings")]
    assert query_views(*tables, "SELECT title, year FROM merged WHERE userId = 7").first() == ('"Amélie" (2001)', 2001)
