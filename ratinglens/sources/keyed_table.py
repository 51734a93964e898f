"""Current ratings as a table that is updated in small steps.

The table is a base with one row per user and movie, and the changes since.
Each batch of events is written to a folder of its own, which a repeated batch
replaces. From time to time :meth:`RatingTable.compact` merges the changes into
a new base. Readers use the newest base that the table's list of commits names,
so a base that was never finished, or is being written, is never seen, and the
changes it would have held are still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


def latest_ratings(events: DataFrame) -> DataFrame:
    """The rating with the greatest timestamp per user and movie, ties by higher rating."""
    win = F.max(F.struct("timestamp", F.col("rating").cast("double").alias("rating"))).alias("w")
    return (events.groupBy("userId", "movieId").agg(win)
            .select("userId", "movieId", F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp")))


class RatingTable:
    """The current rating of each user and movie, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark, self.root, self.fmt = spark, root, fmt
        for name, schema in (("commits", "version bigint"), ("changes/batch=-1", RATINGS)):
            spark.createDataFrame([], schema).write.format(fmt).mode("ignore").save(f"{root}/{name}")

    def version(self) -> int | None:
        """The last batch that the base holds; None if there is no base yet."""
        return self.spark.read.format(self.fmt).schema("version bigint").load(f"{self.root}/commits").agg(F.max("version")).first()[0]

    def base(self) -> DataFrame:
        """The newest finished base: one row per user and movie."""
        version = self.version()
        if version is None:
            return self.spark.createDataFrame([], RATINGS)
        return self.spark.read.format(self.fmt).schema(RATINGS).load(f"{self.root}/base/version={version}")

    def read(self) -> DataFrame:
        """The current ratings: the base and the changes since."""
        version = self.version()
        changes = self.spark.read.format(self.fmt).schema(f"{RATINGS}, batch bigint").load(f"{self.root}/changes")
        if version is None:
            return latest_ratings(changes)
        return latest_ratings(self.base().union(changes.where(F.col("batch") > version).drop("batch")))

    def seed(self, ratings: DataFrame) -> None:
        """Start from known ratings, unless there is a base already."""
        if self.version() is None:
            self._write_base(latest_ratings(ratings), -1)

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch of events. Adding the same batch again changes nothing."""
        latest_ratings(events).write.format(self.fmt).mode("overwrite").save(f"{self.root}/changes/batch={batch_id}")

    def compact(self, batch_id: int) -> None:
        """Write a new base of everything up to the last batch, ``batch_id``.

        Older bases and changes stay for their readers; nothing refers to them
        once those are done.
        """
        self._write_base(self.read(), batch_id)

    def _write_base(self, ratings: DataFrame, version: int) -> None:
        ratings.write.format(self.fmt).mode("overwrite").save(f"{self.root}/base/version={version}")
        (self.spark.createDataFrame([(version,)], "version bigint").coalesce(1)
         .write.format(self.fmt).mode("append").save(f"{self.root}/commits"))
