"""Rating-form posts: checking them and turning accepted ones into events.

The form allows users 1 to 9999 and ratings 1.0 to 5.0 in half stars, and the
title must be an exact catalog title. A post is resolved to the lowest movie
id with that title. Double clicks are separate posts and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.events import encode_rating_event
from ratinglens.functions.ratings import epoch_seconds, is_half_star
from ratinglens.operators.catalog import first_id_per_title
from ratinglens.operators.joins import dimension_join

# Range of user ids the rating form accepts.
MIN_FORM_USER = 1
MAX_FORM_USER = 9999

NULL_FIELD = "null_field"
BAD_USER = "bad_user"
BAD_RATING = "bad_rating"
UNKNOWN_TITLE = "unknown_title"


def check_submissions(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every post with its resolved ``movieId`` and ``reason`` (NULL when accepted).

    The reason is the first failing check of ``null_field``, ``bad_user``,
    ``bad_rating`` and ``unknown_title``.
    """
    ids = first_id_per_title(catalog.where(F.col("title").isNotNull()))
    posts = dimension_join(submissions, ids, "title", "left", size_source=catalog)
    user, rating = F.col("userId"), F.col("rating")
    reason = (F.when(user.isNull() | F.col("title").isNull() | rating.isNull(), F.lit(NULL_FIELD))
              .when((user < MIN_FORM_USER) | (user > MAX_FORM_USER), F.lit(BAD_USER))
              .when(~is_half_star(rating), F.lit(BAD_RATING))
              .when(F.col("movieId").isNull(), F.lit(UNKNOWN_TITLE)))
    return posts.withColumn("reason", reason)


def submission_rejects(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """``submissionId, reason`` of every post that cannot become an event."""
    return (check_submissions(submissions, catalog)
            .where(F.col("reason").isNotNull()).select("submissionId", "reason"))


def submit_ratings(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted posts as events: ``submissionId, userId, movieId, rating, timestamp, event``.

    ``timestamp`` is the post time in whole epoch seconds; ``event`` is the
    JSON message to publish on the rating topic.
    """
    accepted = (check_submissions(submissions, catalog).where(F.col("reason").isNull())
                .select("submissionId", "userId", "movieId",
                        F.col("rating").cast("double").alias("rating"),
                        epoch_seconds("submittedAt").cast("bigint").alias("timestamp")))
    return accepted.withColumn("event", encode_rating_event())


def publish_rating_events(events: DataFrame, target: str, fmt: str = "text",
                          topic: str | None = None, **options: str) -> None:
    """Send the ``event`` column to the rating topic, or write it as text files.

    With ``fmt="kafka"`` (the Kafka connector must be on the classpath) the
    events go to ``topic`` with the given producer ``options``
    (``kafka.bootstrap.servers`` at least). Otherwise the events are written
    as one JSON line each under the folder ``target``, replacing it.
    """
    if fmt == "kafka":
        (events.select(F.col("event").alias("value"))
         .write.format("kafka").option("topic", topic or target).options(**options).save())
    else:
        events.select("event").write.mode("overwrite").text(target)
