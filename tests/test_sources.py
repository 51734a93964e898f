"""Readers and writers: text files, the rating log, the store, the command line."""

import os

import pytest
from pyspark.sql import functions as F

from ratinglens.__main__ import main, named_queries
from ratinglens.sources import tables as t
from ratinglens.sources.rating_log import append_rating_log, read_rating_log
from ratinglens.sources.store import read_store_table, write_store_table
from ratinglens.sources.text_files import read_movies, read_ratings, write_movies, write_ratings


def test_text_files_round_trip(spark, sf001, scratch):
    catalog = t.movie_catalog(spark, sf001).where(F.col("genres").isNotNull())
    write_movies(catalog, os.path.join(scratch, "movies"))
    back = read_movies(spark, os.path.join(scratch, "movies"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, catalog.collect()))
    ratings = t.rating_history(spark, sf001).dropna()
    write_ratings(ratings, os.path.join(scratch, "ratings"))
    again = read_ratings(spark, os.path.join(scratch, "ratings"))
    assert again.count() == ratings.count()
    assert again.agg(F.sum("rating")).first()[0] == pytest.approx(
        ratings.agg(F.sum("rating")).first()[0])


def test_log_appends_and_reads_several_folders(spark, sf001, scratch):
    rows = t.rating_log(spark, sf001)
    first, second = os.path.join(scratch, "batch"), os.path.join(scratch, "stream")
    append_rating_log(rows, first)
    append_rating_log(rows.limit(10), first)
    append_rating_log(rows.limit(5), second)
    both = read_rating_log(spark, [first, second])
    assert both.count() == rows.count() + 15
    assert dict(both.dtypes)["rating"] == "double"


def test_store_replacement_drops_old_keys(spark, scratch):
    path = os.path.join(scratch, "store")
    # Made-up store records for the test.
    old = spark.createDataFrame([("user:1", "[]"), ("user:2", "[]")], "storeKey string, storeValue string")
    new = spark.createDataFrame([("user:2", '[{"movieId": 3, "rating": 4.0}]')],
                                "storeKey string, storeValue string")
    write_store_table(old, path)
    write_store_table(new, path)
    assert [tuple(r) for r in read_store_table(spark, path).collect()] == [tuple(r) for r in new.collect()]


def test_command_line(spark, sf001, scratch, capsys):
    names = named_queries()
    assert "top_rated_action" in names and "entry_query" not in names
    out = os.path.join(scratch, "cli")
    assert main(["total_movies", sf001, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).first()["total_movies"] > 0
    assert main(["list"]) == 0
    assert "rating_series" in capsys.readouterr().out
