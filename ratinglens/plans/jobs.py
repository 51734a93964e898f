"""End-to-end jobs: the nine rating reports and refreshing recommendations."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.operators import catalog as cat
from ratinglens.operators import reports as rep
from ratinglens.operators.cleaning import dedup_latest, split_ratings
from ratinglens.operators.recommend import (
    predict, recommend_unseen_model, rmse, save_model, train_als,
)
from ratinglens.operators.serving import pack_recommendations
from ratinglens.sources.rating_log import EmptyRatingLog
from ratinglens.sources.reports import read_report_rows, write_report
from ratinglens.session import materialize
from ratinglens.sources.store import write_store_table

log = logging.getLogger(__name__)

# The nine reports, in the order they are produced, with their row order.
REPORT_ORDER = (
    "total_movies", "total_users", "total_ratings", "top_genres",
    "rating_distribution", "top_years", "top_rated_action",
    "avg_rating_by_year", "rating_statistics",
)


def report_frames(catalog: DataFrame, ratings: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """The nine reports as ``name -> (DataFrame, row order)``.

    The ratings are read once: :func:`ratinglens.operators.reports.rating_summaries`
    groups them by rating value, movie and user in one pass, the small result
    is checkpointed, and the six rating reports come from it. The three
    catalog reports read the catalog.
    """
    summaries = materialize(rep.rating_summaries(ratings))
    derived = rep.reports_from_summaries(summaries, catalog)
    return {
        "total_movies": (rep.total_movies(catalog), ["total_movies"]),
        "total_users": (derived["total_users"], ["total_users"]),
        "total_ratings": (derived["total_ratings"], ["total_ratings"]),
        "top_genres": (cat.top_genres(catalog, 15), ["rank"]),
        "rating_distribution": (derived["rating_distribution"],
                                [F.col("rating").asc_nulls_first()]),
        "top_years": (cat.top_years(catalog, 10), ["rank"]),
        "top_rated_action": (derived["top_rated_action"], ["rank"]),
        "avg_rating_by_year": (derived["avg_rating_by_year"], ["year"]),
        "rating_statistics": (derived["rating_statistics"], ["total_count"]),
    }


def run_reports(catalog: DataFrame, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Write the nine reports as JSON documents under ``out_dir``; return their rows.

    Both inputs are read once for all nine reports: the ratings through one
    grouped pass, the (small) catalog from a cached copy. A rerun replaces
    every document. The result has ``report, row_index, row_json``.
    """
    catalog = catalog.select("movieId", "title", "genres").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = report_frames(catalog, ratings.select("userId", "movieId", "rating", "timestamp"))
        paths = {name: f"{out_dir}/{name}" for name in frames}
        # The reports are small and independent: submit their jobs together so
        # the cluster runs them side by side instead of one after another.
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            done = [pool.submit(write_report, frame, paths[name], order)
                    for name, (frame, order) in frames.items()]
            for future in done:
                future.result()
    finally:
        catalog.unpersist()
    return read_report_rows(ratings.sparkSession, {n: paths[n] for n in REPORT_ORDER})


@dataclass
class RefreshResult:
    """What a recommendation refresh did."""

    cleaned_count: int
    test_count: int
    rmse: float | None
    model_path: str
    recommendations: DataFrame


def refresh_recommendations(log_rows: DataFrame, model_path: str, store_path: str,
                            n: int = 10, refit: bool = False) -> RefreshResult:
    """Clean, split, train, evaluate, save, recommend and publish.

    Cleaning keeps one complete row per user and movie (latest timestamp,
    then higher rating). The repeatable split holds out about 20%; the RMSE
    is measured on held-out rows whose user and movie the model knows (NULL
    without such rows). With ``refit`` the published model is trained on all
    cleaned rows instead and nothing is measured, so users whose ratings were
    all held out still get lists.
    Each user's list replaces the stored one, in rank order.
    """
    # Checkpointed, not cached: later steps read it several times, and a lost
    # executor costs a re-read instead of a recomputation from the log.
    cleaned = materialize(dedup_latest(log_rows))
    cleaned_count = cleaned.count()
    if cleaned_count == 0:
        raise EmptyRatingLog("the rating log has no complete rows to train on")
    error, test_count = None, 0
    if refit:
        model = train_als(cleaned)
    else:
        parts = split_ratings(cleaned)
        test = parts.where(F.col("part") == "test")
        model = train_als(parts.where(F.col("part") == "train"))
        error = rmse(predict(model, test.select("userId", "movieId", "rating"))).first()["rmse"]
        test_count = test.count()
    save_model(model, model_path)
    recs = materialize(recommend_unseen_model(model, cleaned, n))
    write_store_table(pack_recommendations(recs), store_path)
    log.info("cleaned=%d test=%d rmse=%s", cleaned_count, test_count, error)
    return RefreshResult(cleaned_count, test_count, error, model_path, recs)

