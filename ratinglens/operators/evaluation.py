"""How good the rating model is: hits of its top lists, and the choice of its settings."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ratings import is_training
from ratinglens.operators.cleaning import rated_pairs
from ratinglens.operators.joins import dimension_join
from ratinglens.operators.recommend import (
    predict, recommend_popular, recommend_unseen_model, train_als,
)
from ratinglens.session import materialize

# Ratings from here on say that a user likes the movie.
LIKED_FROM = 4.0

# Shares of the repeatable split, in percent: rows to fit on, and the end of the
# rows that settings are compared on. What follows stays unseen.
FIT_PERCENT, VALIDATION_PERCENT = 60, 80

# Most ratings that one task holds while settings are compared: about 200 MB.
BLOCK_RATINGS = 16_000_000

TUNING_SCHEMA = ("rank int, regularisation double, validation_count bigint, "
                 "validation_rmse double, mean_rmse double, chosen boolean")


def evaluate_lists(model: ALSModel | None, train: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """Precision and recall at ``n`` of the model's lists and of plain popularity lists.

    Users count who have training rows and like a movie of ``test`` that also
    occurs in ``train``. Neither list holds movies the user has in ``train``.
    Precision is the mean of hits / ``n``, recall that of hits / liked movies;
    all four are NULL without such users. Without training rows there is no
    model to pass, and nobody counts.
    """
    if model is None:
        return train.sparkSession.range(1).select(
            F.lit(0).cast("bigint").alias("users"), *[F.lit(None).cast("double").alias(f"{name}_{measure}")
                                                      for name in ("model", "popular") for measure in ("precision", "recall")])
    rated = materialize(rated_pairs(train))
    liked = test.where(F.col("rating") >= LIKED_FROM).select("userId", "movieId")
    liked = dimension_join(liked, rated.select("movieId").distinct(), "movieId", "left_semi")
    liked = materialize(liked.join(rated.select("userId").distinct(), "userId", "left_semi"))
    users = liked.groupBy("userId").agg(F.count("*").alias("liked"))
    ids = users.select("userId")

    def hits(lists: DataFrame, name: str) -> DataFrame:
        return (lists.join(liked, ["userId", "movieId"], "left_semi")
                .groupBy("userId").agg(F.count("*").alias(name)))

    found = (users.join(hits(recommend_unseen_model(model, rated, n, ids), "model"), "userId", "left")
             .join(hits(recommend_popular(rated, ids, n), "popular"), "userId", "left")
             .fillna(0, ["model", "popular"]))
    return found.agg(
        F.count("*").alias("users"),
        *[F.avg(F.col(name) / by).alias(f"{name}_{measure}") for name in ("model", "popular")
          for measure, by in (("precision", F.lit(n)), ("recall", F.col("liked")))])


def blocks_side_by_side(ratings: int, fits: int, parallelism: int) -> int:
    """Blocks for each of some fits that run at once and share the cluster's ``parallelism``."""
    return max(ceil(parallelism / fits), ceil(ratings / BLOCK_RATINGS), 1)


def tune_als(cleaned: DataFrame, ranks: Sequence[int] = (10, 20),
             reg_params: Sequence[float] = (0.01, 0.1, 0.3)) -> tuple[DataFrame, ALSModel | None]:
    """Compare settings by their error on validation rows, and refit the best one.

    Returns one row per setting (see ``TUNING_SCHEMA``) and the model of the
    chosen setting, fitted on fit and validation rows together. The lowest
    error wins, ties by lower rank, then higher regularisation. Without
    validation rows that the fit rows can predict nothing is chosen, and the
    model is None.

    The settings are fitted side by side, each in a few blocks. In every
    iteration a user's factors go to each block with a movie of theirs, so
    few blocks send far less than one block for every core of the cluster.
    """
    seen = materialize(cleaned.where(is_training(train_percent=VALIDATION_PERCENT)))
    in_fit = is_training(train_percent=FIT_PERCENT)
    fit, validation = seen.where(in_fit), seen.where(~in_fit)
    mean, ratings = fit.agg(F.avg("rating"), F.count("*")).first()
    if mean is None:  # nothing to fit on
        rows = [(rank, reg_param, 0, None, None, False) for rank in ranks for reg_param in reg_params]
        return cleaned.sparkSession.createDataFrame(rows, TUNING_SCHEMA), None
    off = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("rating"), 2)))
    settings = [(rank, reg_param) for rank in ranks for reg_param in reg_params]
    blocks = blocks_side_by_side(ratings, len(settings), cleaned.sparkSession.sparkContext.defaultParallelism)

    def measure(setting: tuple[int, float]) -> tuple:
        rank, reg_param = setting
        scored = predict(train_als(fit, rank=rank, reg_param=reg_param, blocks=blocks), validation)
        return (rank, reg_param, *scored.agg(
            F.count("*"), off(F.col("prediction").cast("double")), off(F.lit(mean))).first())

    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        rows = list(pool.map(measure, settings))
    best = min((row for row in rows if row[3] is not None),
               key=lambda row: (row[3], row[0], -row[1]), default=None)
    table = cleaned.sparkSession.createDataFrame([(*row, row is best) for row in rows], TUNING_SCHEMA)
    return table, best and train_als(seen, rank=best[0], reg_param=best[1])
