"""The rating log: an append-only table of rating events.

The table format is a parameter: Parquet by default, ``delta`` where the Delta
Lake package is on the classpath. Streaming ingestion and batch appends each
own a folder (a streaming file sink lists only the files it committed, so a
batch append into its folder would be invisible); ``read_rating_log`` reads
any number of such folders as one table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = ("userId", "movieId", "rating", "timestamp")


class MissingRatingLog(FileNotFoundError):
    """The rating log does not exist yet."""


class EmptyRatingLog(ValueError):
    """The rating log holds no usable rows."""


def _typed_columns() -> list:
    return [
        F.col("userId").cast("bigint").alias("userId"),
        F.col("movieId").cast("bigint").alias("movieId"),
        F.col("rating").cast("double").alias("rating"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
    ]


def typed_log_rows(df: DataFrame) -> DataFrame:
    """The four log columns with the log's types: BIGINT ids and time, DOUBLE rating."""
    return df.select(*_typed_columns())


def read_rating_log(spark: SparkSession, paths: str | Iterable[str],
                    fmt: str = "parquet") -> DataFrame:
    """Read one or more log folders as one table of the four log columns.

    Raises :class:`MissingRatingLog` naming the folder when one does not
    exist, and :class:`EmptyRatingLog` when it exists but holds no data.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for path in paths:
        try:
            df = spark.read.format(fmt).load(path)
        except AnalysisException as err:
            if err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise EmptyRatingLog(f"rating log at {path} holds no data yet") from err
            raise MissingRatingLog(
                f"rating log not found at {path}: run ingestion first") from err
        frames.append(df.select(*LOG_COLUMNS))
    if not frames:
        raise MissingRatingLog("no rating log folder given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def append_rating_log(ratings: DataFrame, path: str, fmt: str = "parquet",
                      partition_by: Iterable[str] = ()) -> None:
    """Append typed rows to a log folder, creating it on first write."""
    extra = list(partition_by)
    rows = ratings.select(*_typed_columns(), *extra)
    writer = rows.write.format(fmt).mode("append")
    if extra:
        writer = writer.partitionBy(*extra)
    writer.save(path)
