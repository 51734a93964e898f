"""Each day's most rated movies, kept up to date from the rating topic.

The stream passes every (day, movie, user) on once; what it has passed on is
kept in the state store until no event of that day can come any more. Each micro-batch writes its new users per day and
movie to a folder named after the batch, which a retried batch replaces, so
neither batch boundaries nor restarts change the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglens.functions.events import decode_rating_events
from ratinglens.streaming.ingest import create_table

# Events older than this when they reach the topic are left out, in seconds.
MAX_AGE = 30 * 24 * 3600

# How much earlier a message may have been appended than others that were read
# before it, in seconds. Topic partitions are not read in step.
MAX_LAG = 7 * 24 * 3600

COUNTS_SCHEMA = "day date, movieId bigint, users bigint"


def daily_raters(messages: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """``day, movieId, userId`` of valid events, by the event's own UTC day.

    Events dated after their message was appended, or more than ``max_age``
    seconds before, are left out.
    """
    events = decode_rating_events(messages.withColumnRenamed("timestamp", "appended"), keep=("appended",))
    appended = F.unix_micros("appended") / 1_000_000
    in_time = (F.col("timestamp") <= F.floor(appended)) & (F.col("timestamp") >= F.ceil(appended) - max_age)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86400).cast("int"))
    return events.where(F.col("reason").isNull() & in_time).select(day.alias("day"), "movieId", "userId")


def start_trending_movies(messages: DataFrame, table_path: str, checkpoint: str,
                          fmt: str = "parquet", available_now: bool = False,
                          max_lag: int = MAX_LAG) -> StreamingQuery:
    """Count the distinct users of each movie and day while the stream runs.

    The state of a day is removed once events of a day later by ``MAX_AGE``,
    ``max_lag`` and a day have been read.
    """
    create_table(messages.sparkSession, COUNTS_SCHEMA, f"{table_path}/batch=-1", fmt)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "movieId").agg(F.count("*").alias("users"))
         .write.format(fmt).mode("overwrite").save(f"{table_path}/batch={batch_id}"))

    # A day's state ends when the newest day is older than this; an event is at most a day later than its day's start.
    keep = f"{MAX_AGE + max_lag + 24 * 3600} seconds"
    raters = daily_raters(messages).withColumn("begins", F.col("day").cast("timestamp")).withWatermark("begins", keep)
    writer = (raters.dropDuplicates(["begins", "movieId", "userId"]).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write_counts))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_trending_movies(spark: SparkSession, table_path: str, n: int = 10,
                         fmt: str = "parquet") -> DataFrame:
    """The present lists: ``day, rank, movieId, users``, ties by lower ``movieId``."""
    counts = (spark.read.format(fmt).load(table_path)
              .groupBy("day", "movieId").agg(F.sum("users").alias("users")))
    best_first = Window.partitionBy("day").orderBy(F.desc("users"), F.asc("movieId"))
    return (counts.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int").alias("rank"), "movieId", "users"))
