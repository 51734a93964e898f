"""Suggestions for users who rated since the last training.

A stream of rating events keeps the table of current ratings up to date. For
the users of each micro-batch it looks up the movies similar to those they
like, in a stored table of lists, and writes their new suggestions to a folder
named after the batch. The newest batch of a user counts, so a repeated batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglens.operators.joins import dimension_join
from ratinglens.operators.similar import LIKED_FROM
from ratinglens.sources.keyed_table import RatingTable
from ratinglens.streaming.ingest import create_table
from ratinglens.streaming.state import COMPACT_EVERY, valid_events

SUGGESTIONS = "userId bigint, rank int, movieId bigint, score bigint"


def suggest(current: DataFrame, lists: DataFrame, n: int = 10, liked_from: float = LIKED_FROM) -> DataFrame:
    """``userId, rank, movieId, score``: the movies that most lists of a user's liked movies hold.

    ``current`` has one rating per user and movie, ``lists`` the columns
    ``movieId, similarMovieId``. Rated movies are left out; ties by lower id.
    """
    liked = current.where(F.col("rating") >= liked_from).select("userId", "movieId")
    found = dimension_join(liked, lists.select("movieId", "similarMovieId"), "movieId", "inner")
    scores = found.groupBy("userId", F.col("similarMovieId").alias("movieId")).agg(F.count("*").alias("score"))
    unrated = scores.join(current.select("userId", "movieId"), ["userId", "movieId"], "left_anti")
    best_first = Window.partitionBy("userId").orderBy(F.desc("score"), F.asc("movieId"))
    return (unrated.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .select("userId", "rank", "movieId", "score"))


def start_suggestions(messages: DataFrame, ratings: RatingTable, lists_path: str, table_path: str, checkpoint: str,
                      n: int = 10, available_now: bool = False, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Suggest movies to the users of each micro-batch of the topic's ``messages``."""
    spark = messages.sparkSession
    create_table(spark, SUGGESTIONS, f"{table_path}/batch=-1", "parquet")

    def write_suggestions(batch: DataFrame, batch_id: int) -> None:
        ratings.merge(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            ratings.compact(batch_id)
        session = batch.sparkSession
        raters = session.read.parquet(f"{ratings.root}/changes/batch={batch_id}").select("userId").distinct()
        current = ratings.read().join(raters, "userId", "left_semi")
        found = suggest(current, session.read.parquet(lists_path), n)
        # Users without a suggestion have a row too, which takes the place of earlier ones.
        (raters.join(found, "userId", "left").select("userId", "rank", "movieId", "score")
         .write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}"))

    writer = valid_events(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_suggestions)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_suggestions(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest suggestions of each user."""
    written = spark.read.schema(f"{SUGGESTIONS}, batch bigint").parquet(table_path)
    newest = F.max("batch").over(Window.partitionBy("userId"))
    return (written.withColumn("newest", newest).where((F.col("batch") == F.col("newest")) & F.col("movieId").isNotNull())
            .select("userId", "rank", "movieId", "score"))
