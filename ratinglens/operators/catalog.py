"""Operators over the movie catalog: parsing, genres, years, titles and posters.

Every operator takes the catalog as stored (``movieId, title, genres``) and
counts exactly repeated lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.titles import (
    genre_list, has_genre_substring, has_genre_token, search_title,
    year_first_match, year_from_suffix,
)
from ratinglens.operators.joins import dimension_join
from ratinglens.operators.ordering import with_running_total
from ratinglens.schemas import PLACEHOLDER_POSTER
from ratinglens.sources.tables import catalog_lines


def parse_movie_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct catalog lines with both release-year rules, search key and genre list."""
    return catalog_lines(catalog).select(
        "movieId", "title", "genres",
        year_from_suffix("title").alias("year"),
        year_first_match("title").alias("year_first"),
        search_title("title").alias("search_title"),
        genre_list("genres").alias("genre_list"),
    )


def with_year(movies: DataFrame) -> DataFrame:
    """Add ``year`` by the suffix rule."""
    return movies.withColumn("year", year_from_suffix("title"))


def with_known_year(df: DataFrame) -> DataFrame:
    """Rows whose ``year`` is known."""
    return df.where(F.col("year").isNotNull())


def movie_genres(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog line and genre piece: ``movieId, title, genre``.

    A genre listed twice gives two rows; NULL genres give none.
    """
    return catalog_lines(catalog).select(
        "movieId", "title", F.explode(genre_list("genres")).alias("genre"))


def genre_counts(catalog: DataFrame) -> DataFrame:
    """``genre, count``: how many genre pieces equal each genre, over distinct lines."""
    return movie_genres(catalog).groupBy("genre").agg(F.count("*").alias("count"))


def genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct genre pieces with their 1-based ``position`` in byte order."""
    genres = movie_genres(catalog).select("genre").distinct()
    return (with_running_total(genres, ["genre"], name="position")
            .select("genre", F.col("position").cast("int").alias("position")))


def top_genres(catalog: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most common genres, ties by genre: ``rank, genre, count``."""
    top = genre_counts(catalog).orderBy(F.desc("count"), "genre").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "genre"))
    return top.select(rank.cast("int").alias("rank"), "genre", "count")


def movies_per_year(catalog: DataFrame) -> DataFrame:
    """``year, movie_count`` over distinct lines with a known year."""
    return (with_known_year(with_year(catalog_lines(catalog)))
            .groupBy("year").agg(F.count("*").alias("movie_count")))


def top_years(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` years with the most movies, ties by year: ``rank, year, movie_count``."""
    top = movies_per_year(catalog).orderBy(F.desc("movie_count"), "year").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("movie_count"), "year"))
    return top.select(rank.cast("int").alias("rank"), "year", "movie_count")


def movies_in_genre(catalog: DataFrame, genre: str = "Action") -> DataFrame:
    """Distinct lines matching ``genre`` as a substring or as a whole piece.

    Both match flags are returned; NULL genres match neither.
    """
    lines = catalog_lines(catalog).select(
        "movieId", "title", "genres",
        F.coalesce(has_genre_substring("genres", genre), F.lit(False)).alias("substring_match"),
        F.coalesce(has_genre_token("genres", genre), F.lit(False)).alias("token_match"))
    return lines.where(F.col("substring_match") | F.col("token_match"))


def filter_genre(df: DataFrame, genre: str, match: str = "substring") -> DataFrame:
    """Rows whose ``genres`` match ``genre``; case-sensitive, NULL never matches.

    ``match`` is ``"substring"`` (``Live-Action`` matches ``Action``),
    ``"token"`` (one pipe-separated piece equals it) or ``"regex"`` (a Java
    regular expression found anywhere in the string).
    """
    if match == "substring":
        cond = has_genre_substring("genres", genre)
    elif match == "token":
        cond = has_genre_token("genres", genre)
    elif match == "regex":
        cond = F.col("genres").rlike(genre)
    else:
        raise ValueError(f"unknown genre match mode: {match}")
    return df.where(F.coalesce(cond, F.lit(False)))


def first_id_per_title(catalog: DataFrame) -> DataFrame:
    """``title, movieId``: the lowest id of every exact title."""
    return catalog.groupBy("title").agg(F.min("movieId").alias("movieId"))


def resolve_titles(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each post's exact title to the lowest matching movie id (NULL if none).

    One default title draws a large share of posts, so the title table is
    joined as a dimension (broadcast under a checked bound).
    """
    ids = first_id_per_title(catalog.where(F.col("title").isNotNull()))
    return dimension_join(submissions.select("submissionId", "title"), ids, "title", "left",
                          size_source=catalog).select("submissionId", "title", "movieId")


def best_poster_per_key(posters: DataFrame) -> DataFrame:
    """One usable poster (or NULL) per exact search key.

    The answer kept for a key is the latest fetch, then the greatest poster;
    it is usable when the response is ``"True"`` and the poster is neither
    NULL nor ``N/A``.
    """
    latest = posters.groupBy("searchTitle").agg(
        F.max(F.struct("fetchedAt", "poster", "response")).alias("a"))
    usable = ((F.col("a.response") == "True") & F.col("a.poster").isNotNull()
              & (F.col("a.poster") != "N/A"))
    return latest.select(F.col("searchTitle").alias("search_title"),
                         F.when(usable, F.col("a.poster")).alias("cached_poster"))


def attach_posters(catalog: DataFrame, posters: DataFrame,
                   placeholder: str = PLACEHOLDER_POSTER) -> DataFrame:
    """Every distinct line with its search key and poster, or the placeholder."""
    lines = catalog_lines(catalog).select(
        "movieId", "title", search_title("title").alias("search_title"))
    return lines.join(best_poster_per_key(posters), "search_title", "left").select(
        "movieId", "title", "search_title",
        F.coalesce("cached_poster", F.lit(placeholder)).alias("poster"))
