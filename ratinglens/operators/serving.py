"""Serving records: packing ranked lists, decoding the store, and what a page shows.

A store record is ``storeKey = "user:<id>"`` and ``storeValue`` = a JSON list
of ``{"movieId", "rating"}`` entries in rank order, where ``rating`` is the
predicted score. Decoding parses the JSON into Spark's VARIANT type and checks
its shape with built-in expressions, so malformed records (truncated JSON, an
object instead of a list) give no rows instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ratings import is_serving_key, serving_key, user_from_serving_key
from ratinglens.functions.titles import search_title
from ratinglens.operators.catalog import best_poster_per_key
from ratinglens.operators.cleaning import dedup_latest
from ratinglens.operators.joins import DEFAULT_BROADCAST_ROWS, dimension_join
from ratinglens.operators.ordering import with_running_total
from ratinglens.schemas import PLACEHOLDER_POSTER
from ratinglens.session import materialize
from ratinglens.sources.tables import catalog_lines

BAD_KEY = "bad_key"
NO_LONGER_PUBLISHED = "no_longer_published"


def pack_recommendations(recs: DataFrame, score: str = "prediction") -> DataFrame:
    """One store record per user from ``userId, movieId, <score>, rank`` rows.

    The list is sorted by rank; each entry is ``{"movieId": id, "rating": score}``.
    A user's rows are few (the top n), so collecting them per user is bounded.
    """
    entry = F.struct(F.col("rank"), F.col("movieId").cast("bigint").alias("movieId"),
                     F.col(score).cast("double").alias("rating"))
    packed = recs.groupBy("userId").agg(F.array_sort(F.collect_list(entry)).alias("l"))
    return packed.select(
        serving_key("userId").alias("storeKey"),
        F.to_json(F.transform("l", lambda e: F.struct(e["movieId"].alias("movieId"),
                                                       e["rating"].alias("rating"))))
        .alias("storeValue"))


def _entries(store: DataFrame) -> DataFrame:
    """``storeKey, position, movieId, score`` for records holding a list of objects.

    ``movieId`` is NULL unless the entry has a JSON integer there: ``"12"``,
    ``13.7`` and ``true`` name no movie.
    """
    doc = F.try_parse_json(F.col("storeValue"))
    items = F.try_variant_get(doc, "$", "array<variant>")
    all_objects = F.forall(items, lambda e: F.schema_of_variant(e).startswith("OBJECT<"))
    lists = (store.select("storeKey", items.alias("items"))
             .where(F.col("items").isNotNull() & all_objects))
    return (lists.select("storeKey", F.posexplode("items").alias("i", "e"))
            .select("storeKey", (F.col("i") + 1).cast("int").alias("position"),
                    F.when(F.schema_of_variant(F.try_variant_get("e", "$.movieId", "variant")) == "BIGINT",
                           F.try_variant_get("e", "$.movieId", "bigint")).alias("movieId"),
                    F.try_variant_get("e", "$.rating", "double").alias("score")))


def decode_store(store: DataFrame) -> DataFrame:
    """``userId, position, movieId, score``: one row per entry of every user list.

    Keys that are not ``user:`` plus a decimal integer are skipped, and so are
    values that are not a JSON list of objects. Repeated movies stay.
    """
    user = user_from_serving_key("storeKey")
    return _entries(store.where(user.isNotNull())).select(
        user.alias("userId"), "position", "movieId", "score")


def drop_rated_entries(lists: DataFrame, rated: DataFrame) -> DataFrame:
    """The ``lists`` that hold movies of ``rated``, without them: ``storeKey, storeValue, removed``.

    ``lists`` has the same columns, ``removed`` counting what went before, and
    ``rated`` has ``storeKey, movieId``. The other entries stay as they are.
    """
    found = (_entries(lists).join(rated, ["storeKey", "movieId"], "left_semi")
             .groupBy("storeKey").agg(F.collect_list("position").alias("gone")))
    items = F.try_variant_get(F.try_parse_json("storeValue"), "$", "array<variant>")
    kept = F.filter(items, lambda e, i: ~F.array_contains("gone", i + 1))
    return lists.join(found, "storeKey").select(
        "storeKey", F.to_json(kept).alias("storeValue"), (F.col("removed") + F.size("gone")).alias("removed"))


def lookup_recommendations(store: DataFrame, users: DataFrame) -> DataFrame:
    """Stored lists of the given ``userId`` rows: ``userId, position, movieId, score``.

    Each user reads the record keyed exactly ``user:<userId>``; a user
    without a record gets no rows.
    """
    keys = users.select("userId", serving_key("userId").alias("storeKey")).distinct()
    entries = _entries(store.join(keys.select("storeKey"), "storeKey", "left_semi"))
    return entries.join(keys, "storeKey").select("userId", "position", "movieId", "score")


def first_entries(entries: DataFrame, key: str) -> DataFrame:
    """Entries with a repeated movie of the same list dropped (first position wins)."""
    first = F.min(F.struct("position", "score"))
    return (entries.groupBy(key, "movieId").agg(first.alias("f"))
            .select(key, F.col("f.position").alias("position"), "movieId",
                    F.col("f.score").alias("score")))


def recommended_movies(store: DataFrame, catalog: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Catalog rows of each stored user's list: ``userId, rank, movieId, score, title, genres``.

    Repeats of a movie within a list and movies missing from the catalog are
    skipped; ``rank`` is the entry's position in the stored list.
    """
    entries = first_entries(decode_store(store).where(F.col("movieId").isNotNull()), "userId")
    lines = catalog_lines(catalog)
    return dimension_join(entries, lines, "movieId", "inner", size_source=catalog,
                          max_broadcast_rows=max_broadcast_rows).select(
        "userId", F.col("position").alias("rank"), "movieId", "score", "title", "genres")


def display_lists(store: DataFrame, catalog: DataFrame, posters: DataFrame,
                  placeholder: str = PLACEHOLDER_POSTER,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``storeKey, rank, movieId, score, title, poster`` for every stored list.

    This is what a page shows for a key, computed once per key rather than
    once per visit.
    """
    entries = first_entries(_entries(store).where(F.col("movieId").isNotNull()), "storeKey")
    lines = catalog_lines(catalog).select(
        "movieId", "title", search_title("title").alias("search_title"))
    shown = dimension_join(entries, lines, "movieId", "inner", size_source=catalog,
                           max_broadcast_rows=max_broadcast_rows)
    with_posters = shown.join(best_poster_per_key(posters), "search_title", "left")
    return with_posters.select(
        "storeKey", F.col("position").alias("rank"), "movieId", "score", "title",
        F.coalesce("cached_poster", F.lit(placeholder)).alias("poster"))


def serve_recommendations(visits: DataFrame, store: DataFrame, catalog: DataFrame,
                          posters: DataFrame,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """For every page visit, the visitor's stored list with titles and posters.

    ``visitId, userId, rank, movieId, score, title, poster``. The store record
    read is the one keyed exactly ``user:<userId>``. Visits of one heavy user
    are many, so the per-key display lists are joined to the visits as a
    dimension: broadcast under a checked bound, else a shuffle join whose
    skewed partitions adaptive execution splits.
    """
    shown = display_lists(store, catalog, posters, max_broadcast_rows=max_broadcast_rows)
    keyed_visits = (visits.where(F.col("userId").isNotNull())
                    .select("visitId", "userId", serving_key("userId").alias("storeKey")))
    return dimension_join(keyed_visits, shown, "storeKey", "inner", size_source=store,
                          max_broadcast_rows=max_broadcast_rows // 40).select(
        "visitId", "userId", "rank", "movieId", "score", "title", "poster")


def missing_poster_lookups(visits: DataFrame, store: DataFrame, catalog: DataFrame, posters: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Search titles that visited pages show but the poster cache lacks, most visited first.

    ``rank, search_title, visits, visitors, movies``. Visits are counted per
    user before they meet the lists, so a frequent visitor costs one row per
    title. A visit counts once for a title, whatever number of movies have it.
    """
    entries = first_entries(_entries(store).where(F.col("movieId").isNotNull()), "storeKey").select("storeKey", "movieId")
    titles = catalog.select("movieId", search_title("title").alias("search_title")).distinct()
    lacking = titles.join(posters.select(F.col("searchTitle").alias("search_title")), "search_title", "left_anti")
    visitors = (visits.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.count("*").alias("visits"))
                .select(serving_key("userId").alias("storeKey"), "visits"))
    shown = materialize(dimension_join(entries.join(visitors, "storeKey"), lacking, "movieId", "inner", size_source=catalog,
                                       max_broadcast_rows=max_broadcast_rows))
    movies = shown.select("search_title", "movieId").distinct().groupBy("search_title").agg(F.count("*").alias("movies"))
    counts = (shown.select("search_title", "storeKey", "visits").distinct().groupBy("search_title")
              .agg(F.sum("visits").alias("visits"), F.count("*").alias("visitors")).join(movies, "search_title"))
    return with_running_total(counts, [F.desc("visits"), F.asc("search_title")], name="rank").select(
        "rank", "search_title", "visits", "visitors", "movies")


def recommendation_uptake(visits: DataFrame, store: DataFrame, events: DataFrame) -> DataFrame:
    """How often visitors rate a movie of their stored list after first seeing it.

    One row per place in the lists: ``position, shown, taken, avg_rating``.
    ``events`` are valid rating events. An entry is taken up when the user's
    latest event for the movie is not before the first visit (in whole
    seconds), and that event's rating enters the mean. So events are reduced to
    the latest per user and movie before any join.
    """
    first = F.floor(F.unix_micros(F.min("visitedAt").cast("timestamp")) / 1_000_000)
    visitors = materialize(visits.where(F.col("userId").isNotNull())
                           .groupBy("userId").agg(first.alias("since")))
    entries = lookup_recommendations(store, visitors.select("userId")).where(F.col("movieId").isNotNull())
    shown = first_entries(entries, "userId").join(visitors, "userId")
    latest = dedup_latest(events.join(visitors.select("userId"), "userId", "left_semi"))
    taken = F.col("timestamp") >= F.col("since")
    return (shown.join(latest, ["userId", "movieId"], "left").groupBy("position")
            .agg(F.count("*").alias("shown"), F.count_if(taken).alias("taken"),
                 F.avg(F.when(taken, F.col("rating"))).alias("avg_rating")))


def published_users(cleaned_log: DataFrame) -> DataFrame:
    """Users who would get a list: they have not rated every movie of the log.

    The distinct (user, movie) pairs are checkpointed once; the movie count
    and the per-user counts both read them instead of the log.
    """
    pairs = materialize(cleaned_log.select("userId", "movieId").distinct())
    total = pairs.select(F.count_distinct("movieId")).scalar()
    per_user = pairs.groupBy("userId").agg(F.count("*").alias("rated"))
    return per_user.where(F.col("rated") < total).select("userId")


def stale_store_keys(store: DataFrame, cleaned_log: DataFrame) -> DataFrame:
    """Store keys a fresh publish would not rewrite: ``storeKey, reason``.

    ``bad_key`` for keys that are not ``user:`` plus a decimal integer,
    ``no_longer_published`` for the rest. Expire or delete these after
    publishing to an external store.
    """
    fresh = published_users(cleaned_log).select(serving_key("userId").alias("storeKey"))
    stale = store.select("storeKey").join(fresh, "storeKey", "left_anti")
    bad = ~is_serving_key("storeKey")
    return stale.select("storeKey", F.when(bad, F.lit(BAD_KEY))
                        .otherwise(F.lit(NO_LONGER_PUBLISHED)).alias("reason"))
