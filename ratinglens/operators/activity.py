"""Rating activity: the most-rated movies, per-genre rating volume and monthly volume.

All three pre-aggregate the ratings by a small key before anything meets the
catalog, so a movie holding a large share of the ratings is summed map-side
and never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.ratings import is_complete, nan_as_null
from ratinglens.functions.titles import genre_list
from ratinglens.operators.joins import dimension_join
from ratinglens.sources.tables import catalog_lines

# Epoch values at or above this are taken as milliseconds (1e11 seconds is
# the year 5138; 1e11 milliseconds is 1973).
MILLISECOND_EPOCH_FLOOR = 100_000_000_000


def _per_movie(ratings: DataFrame) -> DataFrame:
    r = nan_as_null("rating")
    return (ratings.where(F.col("movieId").isNotNull()).groupBy("movieId")
            .agg(F.count("*").alias("rating_count"), F.sum(r).alias("rating_sum"),
                 F.count(r).alias("rated")))


def most_rated_movies(ratings: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalog movies with the most ratings: ``rank, movieId, title, rating_count, avg_rating``.

    Movies are counted by id, so remakes sharing a title stay apart; ties go
    to the lower id. NaN ratings count as rows but not in the mean.
    """
    per_movie = _per_movie(ratings)
    lines = catalog_lines(catalog).select("movieId", "title")
    top = (dimension_join(per_movie, lines, "movieId", "inner", size_source=catalog)
           .orderBy(F.desc("rating_count"), "movieId", "title").limit(n))
    order = Window.orderBy(F.desc("rating_count"), "movieId", "title")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "movieId", "title",
                      "rating_count",
                      F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"))


def genre_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre piece: ``genre, movies, rating_count, avg_rating`` over the ratings of its movies.

    A movie counts once per distinct piece of its genre list (``Drama|Drama``
    counts once for Drama); empty pieces are skipped; ``movies`` counts rated
    movies with the genre.
    """
    per_movie = _per_movie(ratings)
    genres = (catalog_lines(catalog).where(F.col("genres").isNotNull())
              .select("movieId", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))
              .where(F.col("genre") != "").distinct())
    joined = dimension_join(per_movie, genres, "movieId", "inner", size_source=catalog)
    return joined.groupBy("genre").agg(
        F.count_distinct("movieId").alias("movies"),
        F.sum("rating_count").alias("rating_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"))


def epoch_month(ts: str = "timestamp") -> F.Column:
    """``yyyy-MM`` (UTC) of an epoch value; milliseconds are recognised, 0 or less is NULL."""
    t = F.col(ts)
    seconds = F.when(t >= MILLISECOND_EPOCH_FLOOR, F.floor(t / 1000)).otherwise(t)
    # Through the epoch day (a DATE), so the session time zone plays no part.
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.when(t > 0, F.date_format(day, "yyyy-MM"))


def ratings_per_month(history: DataFrame, log: DataFrame) -> DataFrame:
    """``month, source, ratings, avg_rating``: complete ratings per month of the rating time."""
    def monthly(df: DataFrame, source: str) -> DataFrame:
        return (df.where(is_complete())
                .select(epoch_month().alias("month"), F.col("rating").cast("double").alias("r"))
                .where(F.col("month").isNotNull())
                .groupBy("month").agg(F.count("*").alias("ratings"), F.avg("r").alias("avg_rating"))
                .select("month", F.lit(source).alias("source"), "ratings", "avg_rating"))
    return monthly(history, "history").unionByName(monthly(log, "log"))
