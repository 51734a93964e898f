"""Take movies off stored recommendation lists once their users have rated them.

The table has a copy of the published store, and one folder of shortened lists
per micro-batch of rating events; a user's newest list counts. A batch starts
from the lists as they were before it, so running it again changes nothing.
Each publication of the store begins a new table, which bounds the number of
shortened lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglens.functions.ratings import serving_key
from ratinglens.operators.serving import drop_rated_entries
from ratinglens.streaming.state import valid_events

LISTS = "storeKey string, storeValue string, removed bigint"

_PUBLISHED = -1


def publish_lists(store: DataFrame, table_path: str) -> None:
    """Begin a table with the lists ``storeKey, storeValue`` of a store. Doing so again after a stop changes nothing."""
    store.select("storeKey", "storeValue", F.lit(0).cast("bigint").alias("removed")).write.mode("overwrite").parquet(f"{table_path}/batch={_PUBLISHED}")


def _lists(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(f"{LISTS}, batch bigint").parquet(table_path)


def _newest(lists: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("storeValue", "removed"), "batch").alias("newest")
    return lists.groupBy("storeKey").agg(newest).select("storeKey", "newest.*")


def start_dropping_rated(messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Shorten the lists of the table while the topic's ``messages`` bring ratings of their movies."""

    def shorten(batch: DataFrame, batch_id: int) -> None:
        rated = batch.select(serving_key("userId").alias("storeKey"), "movieId").distinct()
        before = _lists(batch.sparkSession, table_path).where(F.col("batch") < batch_id)
        asked = _newest(before.join(rated.select("storeKey"), "storeKey", "left_semi"))
        drop_rated_entries(asked, rated).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = valid_events(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(shorten)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_lists(spark: SparkSession, table_path: str) -> DataFrame:
    """The present lists: ``storeKey, storeValue``, and how many entries were ``removed`` from each."""
    return _newest(_lists(spark, table_path))
