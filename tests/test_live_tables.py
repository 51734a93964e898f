"""Similar movies, the table of current ratings, and streams that stop and go on."""

import datetime
import json
import math
import os
import random

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from ratinglens.operators import cleaning, profiling, similar
from ratinglens.sources import tables as t
from ratinglens.sources.keyed_table import RATINGS, RatingTable


def _slices(source: str, folder: str, count: int) -> str:
    table = pq.read_table(source)
    os.makedirs(folder)
    step = -(-table.num_rows // count)
    for i in range(count):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


@pytest.mark.parametrize("block_movies", [1, 7, 4096])
def test_similar_movies_by_brute_force(spark, block_movies):
    """One user likes everything, one movie is liked by all, and one has no common users."""
    draw = random.Random(5)
    liked = {(0, m) for m in range(30)} | {(u, 0) for u in range(40)} | {(u, m) for m in range(1, 28) for u in draw.sample(range(40), draw.randrange(1, 25))}
    liked |= {(100 + u, 99) for u in range(12)}
    users = {m: {u for u, movie in liked if movie == m} for _, m in liked}
    users = {m: found for m, found in users.items() if len(found) >= 10}
    want = set()
    for movie, mine in users.items():
        both = sorted((-len(mine & other) / len(mine | other), m, len(mine & other)) for m, other in users.items() if m != movie and mine & other)
        want |= {(movie, rank, m, common, -share) for rank, (share, m, common) in enumerate(both[:5], 1)}
    found = similar.similar_movies(spark.createDataFrame(sorted(liked), "userId long, movieId long"), 5, block_movies=block_movies)
    assert {tuple(row) for row in found.collect()} == want


def test_no_likes(spark):
    assert similar.similar_movies(spark.createDataFrame([], "userId long, movieId long")).count() == 0


def test_unfinished_base_is_not_seen(spark, scratch):
    table = RatingTable(spark, os.path.join(scratch, "ratings"))
    rows = lambda *values: spark.createDataFrame(list(values), RATINGS)
    read = lambda: sorted(tuple(row) for row in table.read().collect())
    assert read() == []
    table.seed(rows((1, 1, 3.0, 10), (1, 1, 4.0, 10), (2, 1, 1.0, 5)))
    table.seed(rows((9, 9, 1.0, 1)))
    for batch in (0, 0, 1):  # the first one is repeated
        table.merge(rows((1, 1, 2.0, 11 + batch), (3, 3, 5.0, 1), (2, 1, 5.0, 4)), batch)
    want = [(1, 1, 2.0, 12), (2, 1, 1.0, 5), (3, 3, 5.0, 1)]
    assert read() == want
    # A compaction that stopped before its commit leaves a folder that nobody reads.
    rows((7, 7, 1.0, 1)).write.parquet(f"{table.root}/base/version=1")
    assert read() == want and table.version() == -1
    table.compact(1)
    assert table.version() == 1 and sorted(tuple(row) for row in table.base().collect()) == want == read()
    table.merge(rows((3, 3, 1.0, 2)), 2)
    assert read() == [*want[:2], (3, 3, 1.0, 2)]


def test_chart_keeps_every_value_of_few_rows(spark):
    nan = float("nan")
    rows = [(i, value) for i, value in enumerate([1.0, nan, None, 5.0, 5.0, -2.0, 0.0])]
    df = spark.createDataFrame(rows, "i int, v double")
    points = lambda n: sorted((row.interval, row.position, row.value) for row in profiling.line_chart_points(df, ["v"], ["i"], n).collect())
    assert [value for _, _, value in points(1000)] == [1.0, 5.0, 5.0, -2.0, 0.0]
    assert points(1) == [(0, 1, 1.0), (0, 4, 5.0), (0, 6, -2.0), (0, 7, 0.0)]
    assert profiling.line_chart_points(df.where(F.lit(False)), ["v"], ["i"]).count() == 0


def test_ids_that_share_titles_in_a_chain(spark):
    catalog = spark.createDataFrame([(5, "a", None), (3, "a", None), (3, "b", None), (9, "b", None), (9, "b", None), (4, "A", None)], "movieId long, title string, genres string")
    ratings = spark.createDataFrame([(1, 9, 3.0, 7), (1, 5, 4.0, 7), (1, 5, 5.0, 1), (1, 4, 1.0, 1), (2, 77, 2.0, 1), (2, None, 2.0, 1)], RATINGS)
    found = sorted(tuple(row) for row in cleaning.unify_movie_ids(ratings, catalog).collect())
    assert found == [(1, 3, 4.0, 7, 2), (1, 4, 1.0, 1, 1), (2, 77, 2.0, 1, 1)]
