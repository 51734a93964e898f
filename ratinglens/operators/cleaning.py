"""Cleaning the rating log before training: completeness, one current rating
per user and movie, the id sets and the repeatable train/test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ratings import (
    SPLIT_SEED, SPLIT_TRAIN_PERCENT, is_complete, is_training,
)
from ratinglens.operators.components import connected_components
from ratinglens.operators.joins import dimension_join

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")

# Below this many cleaned ratings there is no test set: everything trains.
MIN_ROWS_FOR_SPLIT = 10


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Rows whose four fields are present and whose rating is not NaN."""
    return ratings.where(is_complete()).select(*RATING_COLUMNS)


def dedup_latest(ratings: DataFrame) -> DataFrame:
    """One current rating per ``(userId, movieId)``: latest timestamp, then higher rating.

    Incomplete rows are dropped first. The rating comes back as DOUBLE. The
    per-pair maximum is a partial aggregate, so repeated pairs are combined
    before the shuffle.
    """
    latest = F.max(F.struct(F.col("timestamp"), F.col("rating").cast("double").alias("rating")))
    return (drop_incomplete(ratings)
            .groupBy("userId", "movieId").agg(latest.alias("w"))
            .select("userId", "movieId", F.col("w.rating").alias("rating"),
                    F.col("w.timestamp").alias("timestamp")))


def same_movies(catalog: DataFrame) -> DataFrame:
    """``id, component`` of catalog ids that share a title, directly or over others; the lowest id names them."""
    lines = catalog.select("movieId", "title").distinct()
    titles = lines.groupBy("title").agg(F.min("movieId").alias("a"), F.count("*").alias("n")).where(F.col("n") > 1)
    return connected_components(lines.join(titles, "title").select("a", F.col("movieId").alias("b")))


def unify_movie_ids(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The current rating per user and movie, with one id for all ids of a movie.

    ``userId, movieId, rating, timestamp, old_ids``, the last the number of
    ids under which the user rated the movie. Ids are those of one movie if
    catalog lines give them the same title.
    """
    one_id = same_movies(catalog).withColumnRenamed("id", "movieId")
    renamed = dimension_join(dedup_latest(ratings), one_id, "movieId", "left", size_source=catalog)
    latest = F.max(F.struct("timestamp", "rating")).alias("w")
    return (renamed.groupBy("userId", F.coalesce("component", "movieId").alias("movieId"))
            .agg(latest, F.count("*").alias("old_ids"))
            .select("userId", "movieId", F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp"), "old_ids"))


def dedup_any(ratings: DataFrame) -> DataFrame:
    """One arbitrary complete row per ``(userId, movieId)``."""
    return drop_incomplete(ratings).dropDuplicates(["userId", "movieId"])


def distinct_ids(ratings: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col`` among complete rows (user set or rated-movie set)."""
    return drop_incomplete(ratings).select(col).distinct()


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """``userId, movieId`` of each rating."""
    return ratings.select("userId", "movieId")


def exclude_rated(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Candidate ``pairs`` the user has not rated (an anti-join on user and movie)."""
    return pairs.join(rated_pairs(ratings), ["userId", "movieId"], "left_anti")


def split_ratings(cleaned: DataFrame, train_percent: int = SPLIT_TRAIN_PERCENT,
                  seed: int = SPLIT_SEED,
                  min_rows: int = MIN_ROWS_FOR_SPLIT, method: str = "hash") -> DataFrame:
    """Tag every cleaned row ``part`` = ``train`` or ``test``.

    ``method="hash"`` (the default) is repeatable: it depends only on the ids
    and the seed. ``method="random"`` draws a seeded uniform number per row,
    like ``randomSplit``, and depends on the input's partitioning. With fewer
    than ``min_rows`` rows every row is training data; the row count enters
    as a scalar subquery, so the operator stays lazy. The subquery computes
    ``cleaned`` once more, so pass a checkpointed table when it is costly.
    """
    n = cleaned.select(F.count("*")).scalar()
    if method == "hash":
        in_train = is_training("userId", "movieId", train_percent, seed)
    elif method == "random":
        in_train = F.rand(seed) < F.lit(train_percent / 100.0)
    else:
        raise ValueError(f"unknown split method: {method}")
    train = in_train | (n < F.lit(min_rows))
    return cleaned.withColumn("part", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def unify_rating_stores(history: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both rating stores as one table with the log's columns, tagged by ``source``.

    History rows with a NULL or NaN field are left out. Returns the unified
    rows and a one-row DataFrame ``left_out`` counting them.
    """
    complete = is_complete()
    hist = history.where(complete).select(
        "userId", "movieId", F.col("rating").cast("double").alias("rating"), "timestamp",
        F.lit("history").alias("source"))
    logged = log.select("userId", "movieId", F.col("rating").cast("double").alias("rating"),
                        "timestamp", F.lit("log").alias("source"))
    left_out = history.agg(F.count_if(~F.coalesce(complete, F.lit(False))).alias("left_out"))
    return hist.unionByName(logged), left_out
