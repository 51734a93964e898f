"""Readers of the application's tables stored as Parquet.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reading through ``spark.read.parquet`` keeps predicate
pushdown and column pruning: each operator selects only what it uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines ``movieId, title, genres`` as stored, repeats included."""
    return read_table(spark, data_dir, "movie_catalog")


def catalog_lines(catalog: DataFrame) -> DataFrame:
    """The catalog with exactly repeated lines counted once."""
    return catalog.select("movieId", "title", "genres").distinct()


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical ratings file ``userId, movieId, rating, timestamp``."""
    return read_table(spark, data_dir, "rating_history")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the append-only rating log."""
    return read_table(spark, data_dir, "rating_log")


def rating_stream_path(data_dir: str) -> str:
    """Location of the rating topic's messages stored as a table."""
    return table_path(data_dir, "rating_stream")


def rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating topic's messages read as a static table."""
    return read_table(spark, data_dir, "rating_stream")


def rating_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of the rating form."""
    return read_table(spark, data_dir, "rating_submissions")


def poster_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the poster lookup service, keyed by search title."""
    return read_table(spark, data_dir, "poster_cache")


def rec_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation store as ``storeKey, storeValue`` records."""
    return read_table(spark, data_dir, "rec_store")


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per render of the recommendation page."""
    return read_table(spark, data_dir, "page_visits")


__all__ = [
    "table_path", "read_table", "movie_catalog", "catalog_lines",
    "rating_history", "rating_log", "rating_stream", "rating_stream_path",
    "rating_submissions", "poster_cache", "rec_store", "page_visits",
]
