"""The rating reports: totals, distributions and best-rated titles.

Ratings are joined to the catalog as a dimension (see ``joins``). NaN ratings
count as NULL in every aggregate; out-of-range ratings are kept as they are.
Grouped reports rely on Spark's partial (map-side) aggregation, so a hot
movie or user never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.ratings import nan_as_null
from ratinglens.functions.titles import genre_list, has_genre_substring
from ratinglens.operators.catalog import with_known_year, with_year
from ratinglens.operators.joins import DEFAULT_BROADCAST_ROWS, dimension_join
from ratinglens.operators.ordering import with_running_total
from ratinglens.sources.tables import catalog_lines

# Relative rank error of the approximate median: 1 / accuracy.
MEDIAN_ACCURACY = 10_000


def merge_ratings(ratings: DataFrame, catalog: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every rating with its movie's ``title, genres, year``; unknown movies keep NULLs."""
    movies = with_year(catalog_lines(catalog))
    return dimension_join(
        ratings.select("userId", "movieId", "rating", "timestamp"), movies,
        "movieId", "left", size_source=catalog,
        max_broadcast_rows=max_broadcast_rows,
    ).select("userId", "movieId", "rating", "timestamp", "title", "genres", "year")


def register_views(catalog: DataFrame, ratings: DataFrame) -> None:
    """Expose ``movies`` (with ``year``), ``ratings`` and ``merged`` to ``spark.sql``."""
    with_year(catalog_lines(catalog)).createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
    merge_ratings(ratings, catalog).createOrReplaceTempView("merged")


# Movies that only one of the catalog and the ratings file knows.
UNMATCHED_MOVIES = """
WITH rated AS (SELECT movieId, count(*) AS rating_count FROM ratings
               WHERE movieId IS NOT NULL GROUP BY movieId),
     listed AS (SELECT DISTINCT movieId AS listedId FROM movies)
SELECT coalesce(movieId, listedId) AS movieId,
       CASE WHEN movieId IS NULL THEN 'never_rated' ELSE 'not_in_catalog' END AS finding,
       coalesce(rating_count, 0) AS rating_count
FROM rated FULL JOIN listed ON movieId = listedId
WHERE movieId IS NULL OR listedId IS NULL
"""


def query_views(catalog: DataFrame, ratings: DataFrame, statement: str) -> DataFrame:
    """Answer any SQL query over the views that :func:`register_views` makes."""
    register_views(catalog, ratings)
    return ratings.sparkSession.sql(statement)


def total_movies(catalog: DataFrame) -> DataFrame:
    """``total_movies``: number of distinct catalog lines."""
    return catalog_lines(catalog).agg(F.count("*").alias("total_movies"))


def total_users(ratings: DataFrame) -> DataFrame:
    """``total_users``: exact number of distinct non-NULL users."""
    return ratings.agg(F.count_distinct("userId").alias("total_users"))


def total_ratings(ratings: DataFrame) -> DataFrame:
    """``total_ratings``: number of rows, repeats and NULL fields included."""
    return ratings.agg(F.count("*").alias("total_ratings"))


def rating_statistics(ratings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact min, max and mean, an approximate median, and the row count."""
    r = nan_as_null("rating")
    return ratings.agg(
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.avg(r).alias("mean_rating"),
        F.percentile_approx(r, 0.5, accuracy).alias("median_rating"),
        F.count("*").alias("total_count"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """``rating, count`` per rating value; NULL and NaN share one NULL group."""
    return (ratings.select(nan_as_null("rating").alias("rating"))
            .groupBy("rating").agg(F.count("*").alias("count")))


def _title_groups(merged: DataFrame) -> DataFrame:
    return (merged.where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.avg(nan_as_null("rating")).alias("avg_rating"),
                 F.count("*").alias("rating_count")))


def title_ratings(merged: DataFrame, min_ratings: int = 10) -> DataFrame:
    """``title, avg_rating, rating_count`` for titles with enough ratings.

    Movies sharing a title are pooled; the count includes NULL ratings.
    """
    return _title_groups(merged).where(F.col("rating_count") >= min_ratings)


def top_rated(merged: DataFrame, genre: str = "Action", n: int = 10,
              min_ratings: int = 10) -> DataFrame:
    """Best mean rating among titles whose genres contain ``genre``.

    ``rank, title, avg_rating, rating_count``; ties by title.
    """
    groups = (_title_groups(merged.where(has_genre_substring("genres", genre)))
              .where(F.col("rating_count") >= min_ratings))
    order = [F.desc("avg_rating"), F.asc("title")]
    top = groups.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "title", "avg_rating", "rating_count")


def offered_genres(catalog: DataFrame) -> DataFrame:
    """``genre``: distinct non-empty genre pieces of the catalog."""
    return (catalog.select(F.explode(genre_list("genres")).alias("genre"))
            .where(F.col("genre") != "").distinct())


def _genres_containing(vocabulary: DataFrame) -> DataFrame:
    """``piece, genre`` for every offered genre that occurs inside an offered piece.

    A genre has no pipe, so it is a substring of a genre string exactly when it
    is a substring of one of its pieces. Enumerating the substrings of each
    distinct piece turns substring matching into an equi-join.
    """
    piece = F.col("piece")
    subs = (vocabulary.select(F.col("genre").alias("piece"))
            .select("piece", F.explode(F.sequence(F.lit(1), F.length(piece))).alias("i"))
            .select("piece", "i", F.explode(F.sequence(F.col("i"), F.length(piece))).alias("j"))
            .select("piece", F.expr("substring(piece, i, j - i + 1)").alias("genre")))
    return subs.join(vocabulary, "genre", "left_semi").distinct()


def genre_string_matches(genre_strings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``genres, genre``: each distinct genre string with every offered genre it contains."""
    pieces = (genre_strings.select("genres").distinct()
              .select("genres", F.explode(genre_list("genres")).alias("piece")))
    return pieces.join(_genres_containing(vocabulary), "piece").select(
        "genres", "genre").distinct()


def top_rated_per_genre(merged: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """For every offered genre, its ``n`` best-rated titles (substring match, no minimum).

    Ratings are first summed per ``(title, genres)``; only those partial sums
    meet the genre matches, so the fact table is never repeated per genre.
    """
    r = nan_as_null("rating")
    partial = (merged.where(F.col("title").isNotNull() & F.col("genres").isNotNull())
               .groupBy("title", "genres")
               .agg(F.sum(r).alias("s"), F.count(r).alias("k"), F.count("*").alias("c")))
    # Genre strings come from the (small) catalog, not from the rating sums.
    matches = genre_string_matches(catalog.where(F.col("genres").isNotNull()),
                                   offered_genres(catalog))
    groups = (partial.join(matches, "genres")
              .groupBy("genre", "title")
              .agg(F.try_divide(F.sum("s"), F.sum("k")).alias("avg_rating"),
                   F.sum("c").alias("rating_count"))
              .where(F.col("avg_rating").isNotNull()))
    rank = F.row_number().over(
        Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.asc("title")))
    return (groups.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("genre", F.col("rank").cast("int").alias("rank"), "title",
                    "avg_rating", "rating_count"))


# Grouping ids of the three grouping sets of rating_summaries (a set bit marks
# a column that is not grouped, in the order rating, movieId, userId).
BY_RATING = 3
BY_MOVIE = 5
BY_USER = 6


def rating_summaries(ratings: DataFrame) -> DataFrame:
    """One pass over the ratings, grouped three ways at once.

    ``gid, rating, movieId, userId, rows, rating_sum, rated``: per rating
    value (``gid`` = ``BY_RATING``), per movie (``BY_MOVIE``) and per user
    (``BY_USER``), the row count and the sum and count of non-NULL ratings
    (NaN counts as NULL). The result is as small as the number of distinct
    values, movies and users, and every rating report can be derived from it.
    """
    rows = ratings.select("userId", "movieId", nan_as_null("rating").alias("rating"))
    return rows.groupingSets([["rating"], ["movieId"], ["userId"]],
                             "rating", "movieId", "userId").agg(
        F.grouping_id().alias("gid"), F.count("*").alias("rows"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"))


def reports_from_summaries(summaries: DataFrame, catalog: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """The rating-based reports computed from :func:`rating_summaries`.

    ``total_users``, ``total_ratings``, ``rating_distribution``,
    ``rating_statistics`` (median: the lowest rating value with at least half
    of the non-NULL ratings at or below it), ``top_rated_action`` and
    ``avg_rating_by_year``; the same results as the operators over the raw
    ratings.
    """
    by_rating = summaries.where(F.col("gid") == BY_RATING)
    by_user = summaries.where((F.col("gid") == BY_USER) & F.col("userId").isNotNull())
    by_movie = summaries.where((F.col("gid") == BY_MOVIE) & F.col("movieId").isNotNull()).select(
        "movieId", "rows", "rating_sum", "rated")
    distribution = by_rating.select("rating", F.col("rows").alias("count"))
    known = by_rating.where(F.col("rating").isNotNull())
    ranked = with_running_total(known.select("rating", "rows"), ["rating"], weight="rows",
                                name="cum")
    half = known.agg(F.sum("rows") / 2).scalar()
    median = ranked.agg(F.min(F.when(F.col("cum") >= half, F.col("rating")))).scalar()
    statistics = by_rating.agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        median.alias("median_rating"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_count"))
    lines = with_year(catalog_lines(catalog))
    per_line = dimension_join(by_movie, lines, "movieId", "inner", size_source=catalog,
                              max_broadcast_rows=max_broadcast_rows)
    action = (per_line.where(has_genre_substring("genres", "Action"))
              .groupBy("title").agg(
                  F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
                  F.sum("rows").cast("bigint").alias("rating_count"))
              .where(F.col("rating_count") >= 10))
    order = [F.desc("avg_rating"), F.asc("title")]
    top_action = action.orderBy(*order).limit(10).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "avg_rating", "rating_count")
    by_year = (with_known_year(per_line).groupBy("year").agg(
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        F.sum("rows").cast("bigint").alias("rating_count")))
    return {
        "total_users": by_user.agg(F.count("*").alias("total_users")),
        "total_ratings": by_rating.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_ratings")),
        "rating_distribution": distribution,
        "rating_statistics": statistics,
        "top_rated_action": top_action,
        "avg_rating_by_year": by_year,
    }


def avg_rating_by_year(merged: DataFrame) -> DataFrame:
    """``year, avg_rating, rating_count`` over all ratings of each year's movies."""
    return (with_known_year(merged).groupBy("year")
            .agg(F.avg(nan_as_null("rating")).alias("avg_rating"),
                 F.count("*").alias("rating_count")))
