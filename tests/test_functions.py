"""Column functions on edge cases."""

import pytest
from pyspark.sql import functions as F

from ratinglens.functions import (
    genre_list, is_half_star, search_title, serving_key,
    split_bucket, user_from_serving_key, year_first_match, year_from_suffix,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize("title, suffix, first", [
    ("Name (1994)", 1994, 1994),
    ("Rewind (1984) (2001)", 2001, 1984),
    ("Name (1994)  ", None, 1994),
    ("Span (1995-1998)", 1998, None),
    ("(1999)", 1999, 1999),
    ("1999)", 1999, None),
    ("abc", None, None),
    ("Café (2003)", 2003, 2003),
    ("Untitled", None, None),
])
def test_year_rules(spark, title, suffix, first):
    df = spark.createDataFrame([(title,)], "title string")
    row = df.select(year_from_suffix().alias("s"), year_first_match().alias("f")).first()
    assert (row.s, row.f) == (suffix, first)


@pytest.mark.parametrize("title, key", [
    ("Long Road, The (Route longue, La) (1987)", "Long Road, The"),
    ("(500) Steps (2009)", ""),
    ("  Spaced Out  (2001)", "Spaced Out"),
    ("No Year", "No Year"),
])
def test_search_title(spark, title, key):
    assert _one(spark, search_title("t"), title, "t string") == key


def test_genre_pieces_keep_empty_and_case(spark):
    assert _one(spark, genre_list("g"), "Drama||war| Comedy", "g string") == ["Drama", "", "war", " Comedy"]
    assert _one(spark, genre_list("g"), None, "g string") is None


@pytest.mark.parametrize("value, ok", [
    (1.0, True), (4.5, True), (5.0, True), (0.5, False), (5.5, False), (4.75, False),
    (3.3, False), (float("nan"), False), (None, False),
])
def test_half_stars(spark, value, ok):
    assert _one(spark, is_half_star("r"), value, "r double") is ok


@pytest.mark.parametrize("key, user", [
    ("user:7", 7), ("user:007", 7), ("user:-5", -5), ("user:abc_12", None),
    ("session:5", None), ("user:", None), ("user:99999999999999999999", None), ("user:7 ", None),
])
def test_serving_keys(spark, key, user):
    assert _one(spark, user_from_serving_key("k"), key, "k string") == user


def test_serving_key_round_trip(spark):
    assert _one(spark, serving_key("u"), 6041, "u bigint") == "user:6041"


def test_split_bucket_is_non_negative(spark):
    df = spark.createDataFrame([(-7, -3), (0, 0), (123456789, 987654321)], "userId bigint, movieId bigint")
    buckets = [r.b for r in df.select(split_bucket().alias("b")).collect()]
    assert all(0 <= b < 100 for b in buckets)
    # 0 and 0: (42 mod 1000003) * 48271 mod 2147483647 mod 100 = 2027382 mod 100.
    assert buckets[1] == (42 * 48271) % 2147483647 % 100
