"""Streaming views of the rating topic.

* :func:`start_current_ratings` keeps each user's current rating per movie in a
  :class:`~ratinglens.sources.keyed_table.RatingTable`. Each micro-batch is
  merged into it by user and movie: the latest timestamp wins, ties by higher
  rating. Because that is a maximum, applying a batch twice or in another order
  changes nothing, and no state has to be kept outside the table.
* :func:`start_rating_distribution` keeps a running count per rating value
  and rewrites the (small) distribution table after each micro-batch.

Both resume from their checkpoint after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglens.functions.events import decode_rating_events
from ratinglens.sources.keyed_table import RatingTable
from ratinglens.streaming.ingest import create_table

#: Batches after which their changes are merged into the base of a table.
COMPACT_EVERY = 20


def valid_events(messages: DataFrame) -> DataFrame:
    """``userId, movieId, rating, timestamp`` of the topic's valid messages."""
    checked = decode_rating_events(messages)
    return (checked.where(F.col("reason").isNull())
            .select("userId", "movieId", F.col("rating").cast("double").alias("rating"),
                    "timestamp"))


def start_current_ratings(messages: DataFrame, log_events: DataFrame | None,
                          table_path: str, checkpoint: str, fmt: str = "parquet",
                          available_now: bool = False,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge log rows (a stream over the log folder) and valid topic events by key.

    ``log_events`` is a streaming DataFrame of log rows or None.
    """
    events = valid_events(messages)
    if log_events is not None:
        events = log_events.select(
            "userId", "movieId", F.col("rating").cast("double").alias("rating"),
            "timestamp").unionByName(events)
    table = RatingTable(messages.sparkSession, table_path, fmt)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.compact(batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_ratings(spark: SparkSession, table_path: str,
                         fmt: str = "parquet") -> DataFrame:
    """The current rating per ``(userId, movieId)``."""
    return RatingTable(spark, table_path, fmt).read()


def start_rating_distribution(messages: DataFrame, table_path: str, checkpoint: str,
                              fmt: str = "parquet",
                              available_now: bool = False) -> StreamingQuery:
    """Running count of valid events per rating value, rewritten each micro-batch."""
    counts = valid_events(messages).groupBy("rating").agg(F.count("*").alias("count"))

    create_table(messages.sparkSession, "rating double, count bigint", table_path, fmt)

    def write_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(table_path)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
