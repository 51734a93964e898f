"""How many different users rate per day, week, month and in total.

Every micro-batch writes one summary of its users per day: a HyperLogLog
sketch, a few kilobytes whatever the number of users. Summaries merge, so any
span of days is answered from them alone, and ratings are read once. A batch
that runs again replaces its own folder, and a user in two summaries counts
once when they are merged, so batch boundaries and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglens.streaming.ingest import create_table
from ratinglens.streaming.trending import daily_raters

#: Base-2 logarithm of a sketch's cells. Estimates are off by about 0.8% (one standard deviation).
SKETCH_BITS = 14

SUMMARY_SCHEMA = "day date, ratings bigint, users binary"

#: Result columns and the days that each one spans; None is all days so far.
SPANS = {"users_day": 1, "users_7_days": 7, "users_30_days": 30, "users_total": None}


def start_active_raters(messages: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Summarise the raters of each day while the topic's messages stream in."""
    create_table(messages.sparkSession, SUMMARY_SCHEMA, f"{table_path}/batch=-1", "parquet")

    def write_summaries(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day").agg(F.count("*").alias("ratings"), F.hll_sketch_agg("userId", SKETCH_BITS).alias("users"))
         .write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}"))

    writer = daily_raters(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_summaries)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_active_raters(spark: SparkSession, table_path: str) -> DataFrame:
    """``day, ratings, users_day, users_7_days, users_30_days, users_total`` for every day from the first to the last.

    The windows run over one row per day, however many ratings there are.
    """
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(table_path)
    by_day = summaries.groupBy("day").agg(F.sum("ratings").alias("ratings"), F.hll_union_agg("users").alias("users"))
    every = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = every.select(F.explode(F.sequence("first", "last")).alias("day")).join(by_day, "day", "left")
    in_order = Window.orderBy(F.unix_date("day"))

    def users(days_back: int | None):
        start = Window.unboundedPreceding if days_back is None else 1 - days_back
        merged = F.hll_union_agg("users").over(in_order.rangeBetween(start, Window.currentRow))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint")

    return days.select("day", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                       *[users(span).alias(name) for name, span in SPANS.items()])
