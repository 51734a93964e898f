"""Named queries over a data folder of the application's tables.

Each function takes a session and the folder holding the tables
(``movie_catalog.parquet``, ``rating_history.parquet``, ...) and returns a
DataFrame. They compose the operators of :mod:`ratinglens.operators`; jobs
that write (reports, models, stores, streams) write below a fresh folder of
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ratinglens.operators import activity
from ratinglens.operators import catalog as cat
from ratinglens.operators import cleaning, evaluation, profiling, reports, serving, similar
from ratinglens.operators import submissions as subs
from ratinglens.plans import jobs
from ratinglens.session import materialize, work_dir
from ratinglens.sources import tables as t
from ratinglens.sources.keyed_table import RatingTable
from ratinglens.sources.rating_log import append_rating_log, read_rating_log
from ratinglens.sources.store import read_store_table, write_store_table
from ratinglens.streaming.active import read_active_raters, start_active_raters
from ratinglens.streaming.new_raters import read_suggestions, start_suggestions
from ratinglens.streaming.rated_entries import publish_lists, read_lists, start_dropping_rated
from ratinglens.streaming.state import (
    read_current_ratings, start_current_ratings, start_rating_distribution,
)
from ratinglens.streaming.trending import read_trending_movies, start_trending_movies

log = logging.getLogger(__name__)

# The user whose page request is answered.
PAGE_USER = 7

# Ordering of the rating series: the merged view's keys, ascending.
SERIES_ORDER = ("userId", "movieId", "timestamp", "rating")


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merge_ratings(t.rating_history(spark, data_dir),
                                 t.movie_catalog(spark, data_dir))


def _cleaned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_latest(t.rating_log(spark, data_dir))


# ------------------------------------------------------------------ catalog

def parse_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog lines with both year rules, poster search key and genre list."""
    return cat.parse_movie_catalog(t.movie_catalog(spark, data_dir))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog line and listed genre."""
    return cat.movie_genres(t.movie_catalog(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct genres offered for selection, with their position."""
    return cat.genre_vocabulary(t.movie_catalog(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per genre over the whole catalog."""
    return cat.genre_counts(t.movie_catalog(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most common genres."""
    return cat.top_genres(t.movie_catalog(spark, data_dir), 15)


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per release year."""
    return cat.movies_per_year(t.movie_catalog(spark, data_dir))


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten release years with the most movies."""
    return cat.top_years(t.movie_catalog(spark, data_dir), 10)


def movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action movies by substring and by whole-genre match."""
    return cat.movies_in_genre(t.movie_catalog(spark, data_dir), "Action")


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form post's title mapped to the lowest catalog id with that exact title."""
    return cat.resolve_titles(t.rating_submissions(spark, data_dir),
                              t.movie_catalog(spark, data_dir))


def attach_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog movie with its cached poster or the placeholder."""
    return cat.attach_posters(t.movie_catalog(spark, data_dir), t.poster_cache(spark, data_dir))


def preview_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten catalog lines by movie id."""
    lines = t.movie_catalog(spark, data_dir).select("movieId", "title", "genres")
    return profiling.preview(lines, [F.col("movieId").asc(), F.col("title").asc(),
                                     F.col("genres").asc_nulls_first()], 10)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten ratings by user, movie, time and rating, a sample to show."""
    ratings = t.rating_history(spark, data_dir).select("userId", "movieId", "rating", "timestamp")
    return profiling.preview(ratings, [F.col(c).asc_nulls_first() for c in SERIES_ORDER], 10)


# ------------------------------------------------------------------ reports

def query_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that only the catalog or only the ratings know, asked in SQL over the views."""
    return reports.query_views(t.movie_catalog(spark, data_dir), t.rating_history(spark, data_dir),
                               reports.UNMATCHED_MOVIES)


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's title, genres and release year."""
    return _merged(spark, data_dir)


def total_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct catalog lines."""
    return reports.total_movies(t.movie_catalog(spark, data_dir))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users in the ratings file."""
    return reports.total_users(t.rating_history(spark, data_dir))


def total_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the ratings file, repeats and incomplete rows included."""
    return reports.total_ratings(t.rating_history(spark, data_dir))


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, approximate median and row count of the ratings."""
    return reports.rating_statistics(t.rating_history(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value; NULL and NaN ratings form one NULL group."""
    return reports.rating_distribution(t.rating_history(spark, data_dir))


def title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and row count per title with at least ten ratings."""
    return reports.title_ratings(_merged(spark, data_dir), 10)


def top_rated_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated Action titles with at least ten ratings."""
    return reports.top_rated(_merged(spark, data_dir), "Action", 10, 10)


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offered genre's ten best-rated titles, no minimum number of ratings."""
    return reports.top_rated_per_genre(_merged(spark, data_dir),
                                       t.movie_catalog(spark, data_dir), 10)


def avg_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and row count per release year of the rated movie."""
    return reports.avg_rating_by_year(_merged(spark, data_dir))


def run_rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine reports as JSON documents and return their rows."""
    return jobs.run_reports(t.movie_catalog(spark, data_dir),
                            t.rating_history(spark, data_dir),
                            work_dir(spark, "reports"))


# ---------------------------------------------------------------- profiling

def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical columns of the merged view."""
    return profiling.column_types(_merged(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric merged column."""
    return profiling.describe_numeric(_merged(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric merged columns."""
    return profiling.correlation_matrix(_merged(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the ratings, empty bins included."""
    return profiling.histogram(t.rating_history(spark, data_dir), "rating", 10)


def timestamp_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the merged rating timestamps."""
    return profiling.histogram(_merged(spark, data_dir), "timestamp", 20)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of the ratings."""
    return profiling.boxplot_stats(t.rating_history(spark, data_dir), "rating")


def title_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many merged ratings each title has."""
    return profiling.value_counts(_merged(spark, data_dir), "title")


def top_genre_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent whole genre strings among the merged ratings."""
    return profiling.top_values(_merged(spark, data_dir), "genres", 10)


def rating_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating column against its position in key order."""
    return profiling.column_series(_merged(spark, data_dir), "rating", SERIES_ORDER)


def line_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric merged column as the points a line chart can show, with every peak and dip."""
    return profiling.line_chart_points(_merged(spark, data_dir), ("userId", "movieId", "rating", "timestamp", "year"),
                                       (*SERIES_ORDER, "year"))


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users of the ratings file (exact for few users)."""
    n = profiling.approx_distinct(t.rating_history(spark, data_dir), "userId")
    return spark.range(1).select(F.lit(n).cast("bigint").alias("approx_users"))


def approx_timestamp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the rating timestamps and their exact count."""
    return profiling.approx_quantiles(t.rating_history(spark, data_dir), "timestamp")


# ----------------------------------------------------------------- cleaning

def drop_incomplete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with every field present and a non-NaN rating."""
    return cleaning.drop_incomplete(t.rating_history(spark, data_dir))


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating per user and movie in the log: latest timestamp, then higher rating."""
    return _cleaned_log(spark, data_dir)


def unify_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of the log with one id per movie where the catalog lists a title under several."""
    return cleaning.unify_movie_ids(t.rating_log(spark, data_dir), t.movie_catalog(spark, data_dir))


def distinct_log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the complete log rows."""
    return cleaning.distinct_ids(t.rating_log(spark, data_dir), "userId")


def distinct_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies of the complete log rows, known to the catalog or not."""
    return cleaning.distinct_ids(t.rating_log(spark, data_dir), "movieId")


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned log rating tagged train or test by the repeatable pair hash."""
    return _fixed_split(spark, data_dir)


def log_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values of the log as stored, before cleaning."""
    log = t.rating_log(spark, data_dir)
    return (log.select(F.col("rating").cast("double").alias("rating"))
            .groupBy("rating").agg(F.count("*").alias("count")))


def unify_rating_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and log in one table tagged by source, appended into a log folder.

    A copy of the log snapshot is the table the history rows are appended to;
    both parts are stored with their ``source`` as a partition. The number of
    history rows left out is the history's row count minus the rows written,
    both read from Parquet footers, so the history is scanned once.
    """
    history = t.rating_history(spark, data_dir)
    unified, _ = cleaning.unify_rating_stores(history, t.rating_log(spark, data_dir))
    target = work_dir(spark, "rating-log")
    append_rating_log(unified.where(F.col("source") == "log"), target,
                      partition_by=["source"])
    append_rating_log(unified.where(F.col("source") == "history"), target,
                      partition_by=["source"])
    stored = spark.read.parquet(target)
    kept = stored.where(F.col("source") == "history").count()
    log.info("history rows left out (NULL or NaN field): %d", history.count() - kept)
    return stored.select("userId", "movieId", F.col("rating").cast("double").alias("rating"),
                         "timestamp", "source")


# --------------------------------------------------------- fixed-factor steps

def _fixed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    # The split counts its input (fewer than ten rows all train); on a
    # checkpointed log that count does not deduplicate the log a second time.
    return cleaning.split_ratings(materialize(_cleaned_log(spark, data_dir)))


# ----------------------------------------------------------------- the model


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every well-liked movie, the ten movies most often liked by the same users."""
    return similar.similar_movies(similar.likes(_cleaned_log(spark, data_dir)))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refresh: clean, split, train, evaluate, save, recommend, publish."""
    root = work_dir(spark, "refresh")
    result = jobs.refresh_recommendations(
        read_rating_log(spark, t.table_path(data_dir, "rating_log")),
        f"{root}/model", f"{root}/store")
    return result.recommendations


def refit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh with the model refitted on every cleaned rating."""
    root = work_dir(spark, "refit")
    result = jobs.refresh_recommendations(
        read_rating_log(spark, t.table_path(data_dir, "rating_log")),
        f"{root}/model", f"{root}/store", refit=True)
    return result.recommendations


# ------------------------------------------------------------------ serving

def decode_rec_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every stored user list, one row each."""
    return serving.decode_store(t.rec_store(spark, data_dir))


def recommended_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of the stored lists, first occurrence of each movie."""
    return serving.recommended_movies(t.rec_store(spark, data_dir),
                                      t.movie_catalog(spark, data_dir))


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page visit shows: the visitor's list with titles and posters."""
    return serving.serve_recommendations(
        t.page_visits(spark, data_dir), t.rec_store(spark, data_dir),
        t.movie_catalog(spark, data_dir), t.poster_cache(spark, data_dir))


def plan_poster_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poster lookups that visited recommendation pages still lack, most visited first."""
    return serving.missing_poster_lookups(t.page_visits(spark, data_dir), t.rec_store(spark, data_dir),
                                          t.movie_catalog(spark, data_dir), t.poster_cache(spark, data_dir))


def stale_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys a fresh publish would leave behind, to expire."""
    cleaned = cleaning.drop_incomplete(t.rating_log(spark, data_dir))
    return serving.stale_store_keys(t.rec_store(spark, data_dir), cleaned)


# -------------------------------------------------------------- submissions

def submit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted form posts as events, also published as text lines."""
    events = materialize(subs.submit_ratings(t.rating_submissions(spark, data_dir),
                                             t.movie_catalog(spark, data_dir)))
    subs.publish_rating_events(events, work_dir(spark, "submitted-events"))
    return events


def submission_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-form posts that cannot become events, with the reason."""
    return subs.submission_rejects(t.rating_submissions(spark, data_dir),
                                   t.movie_catalog(spark, data_dir))


# ------------------------------------------------------------------- events


def _table_files(data_dir: str, name: str) -> str:
    # The pattern makes a stream take a table that is one file as well as one of many.
    return t.table_path(data_dir, name) + "*"


# ----------------------------------------------------------------- activity

def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty catalog movies with the most ratings."""
    return activity.most_rated_movies(t.rating_history(spark, data_dir),
                                      t.movie_catalog(spark, data_dir), 20)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean rating per genre."""
    return activity.genre_rating_stats(t.rating_history(spark, data_dir),
                                       t.movie_catalog(spark, data_dir))


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete ratings per calendar month, for the history and the log."""
    return activity.ratings_per_month(t.rating_history(spark, data_dir),
                                      t.rating_log(spark, data_dir))


def entry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: best-rated Action titles."""
    return top_rated_action(spark, data_dir)
