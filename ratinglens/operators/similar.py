"""Movies liked by the same users.

Counting common users by joining a user's likes with each other makes as many
rows as the square of a busy user's list. Here the movies are dealt to blocks.
Every pair of blocks has one place that adds up a small table of counts, one
cell per pair of movies, while it reads the likes of both, and returns only the
best partners of each movie. No pair of a user's movies ever becomes a row.
Similarity is exact for every pair, so also for lists that are not full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.operators.joins import dimension_join
from ratinglens.operators.ordering import with_running_total
from ratinglens.session import materialize

#: Ratings from here on say that a user likes the movie.
LIKED_FROM = 4.0

#: Users who must like a movie for it to take part.
MIN_LIKES = 10

#: Movies in a block at most; the counts of two blocks take 4 bytes times its square.
BLOCK_MOVIES = 4096

#: Counts added at once.
_STEP = 1 << 20

_PARTNERS = "movieId long, similarMovieId long, common_users long, similarity double"


def likes(cleaned: DataFrame, liked_from: float = LIKED_FROM) -> DataFrame:
    """``userId, movieId`` of ratings that say a user likes the movie, of one rating per pair."""
    return cleaned.where(F.col("rating") >= liked_from).select("userId", "movieId")


def similar_movies(liked: DataFrame, n: int = 10, min_likes: int = MIN_LIKES,
                   block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """The ``n`` movies most often liked by the same users as each movie.

    ``liked`` has each ``userId, movieId`` once. Returns ``movieId, rank,
    similarMovieId, common_users, similarity``, where similarity is the users
    who like both divided by those who like either; ties by lower id. Movies
    with fewer than ``min_likes`` users stay out on both sides.

    A user's likes are sent to at most as many places as there are blocks, and
    only to pairs of blocks in both of which the user likes a movie.
    """
    counted = liked.groupBy("movieId").agg(F.count("*").alias("likes")).where(F.col("likes") >= min_likes)
    movies = materialize(with_running_total(counted, ["movieId"]))
    count = movies.count()
    # Enough pairs of blocks for every core, and no block above its limit.
    cores = liked.sparkSession.sparkContext.defaultParallelism
    size = max(1, min(block_movies, math.ceil(count / math.ceil(math.sqrt(2 * cores)))))
    at = F.col("position") - 1
    blocks = movies.select("movieId", "likes", F.floor(at / size).alias("block"), (at % size).cast("int").alias("cell"))
    placed = dimension_join(liked, blocks, "movieId", "inner", size_source=movies)

    # A user has one row per movie, so this window is bounded by the catalog.
    reached = placed.select("*", F.collect_set("block").over(Window.partitionBy("userId")).alias("others"))
    rows = reached.select("*", F.explode("others").alias("other")).select(
        "userId", "movieId", "likes", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("is_high"))
    places = rows.repartition("low", "high").sortWithinPartitions("low", "high", "userId", "is_high")
    partners = places.mapInArrow(lambda batches: _partners(batches, size, n), _PARTNERS)
    best_first = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.asc("similarMovieId"))
    return (partners.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .select("movieId", "rank", "similarMovieId", "common_users", "similarity"))


class _Place:
    """Common users of the movies of two blocks; rows are the lower block, columns the higher or the same."""

    def __init__(self, size: int, same: bool) -> None:
        self.common = np.zeros(size * size, np.int32)
        self.size, self.same = size, same
        self.ids, self.likes = np.zeros((2, 2, size), np.int64)

    def add(self, user: np.ndarray, movie: np.ndarray, likes: np.ndarray, cell: np.ndarray, high: np.ndarray) -> None:
        """Count the likes of some users, sorted by user, each with all their likes."""
        for side in (0, 1):
            mine = (high == bool(side)) | self.same
            self.ids[side, cell[mine]], self.likes[side, cell[mine]] = movie[mine], likes[mine]
        row, column = (np.arange(len(user)),) * 2 if self.same else (np.flatnonzero(~high), np.flatnonzero(high))
        start = np.searchsorted(user[column], user[row], "left")
        length = np.searchsorted(user[column], user[row], "right") - start
        ends = np.cumsum(length)
        at = 0
        while at < len(row):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + _STEP, "right")))
            part = length[at:upto]
            inside = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
            other = column[np.repeat(start[at:upto], part) + inside]
            np.add.at(self.common, np.repeat(cell[row[at:upto]].astype(np.int64) * self.size, part) + cell[other], 1)
            at = upto

    def best(self, n: int) -> Iterator[pa.RecordBatch]:
        """The best partners of each row and, if they are others, of each column."""
        for side in (0,) if self.same else (0, 1):
            common = self.common.reshape(self.size, self.size)
            common = common.T if side else common
            for cell in np.flatnonzero(self.likes[side]):
                found = np.flatnonzero(common[cell])
                if self.same:
                    found = found[found != cell]
                both = common[cell, found].astype(np.int64)
                similarity = both / (self.likes[side, cell] + self.likes[1 - side, found] - both)
                first = np.argsort(-similarity, kind="stable")[:n]  # cells are in the order of ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), self.ids[side, cell])), pa.array(self.ids[1 - side, found[first]]), pa.array(both[first]),
                     pa.array(similarity[first])], ["movieId", "similarMovieId", "common_users", "similarity"])


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows that differ from the one before in a key."""
    values = [table[key].to_numpy() for key in keys]
    return np.flatnonzero(np.any([value[1:] != value[:-1] for value in values], axis=0)) + 1


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut between users."""
    rest: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
        cuts = _changes(table, ["low", "high", "userId"]) if len(table) else []
        cut = int(cuts[-1]) if len(cuts) else 0
        yield table.slice(0, cut)
        rest = [table.slice(cut)]
    yield from rest


def _partners(batches: Iterator[pa.RecordBatch], size: int, n: int) -> Iterator[pa.RecordBatch]:
    """The best partners found in each place, from rows sorted by place and user."""
    place, key = None, None
    for table in _whole_users(batches):
        if not len(table):
            continue
        cuts = _changes(table, ["low", "high"]).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(table)]):
            rows = table.slice(start, end - start)
            here = rows["low"][0].as_py(), rows["high"][0].as_py()
            if here != key:
                if place is not None:
                    yield from place.best(n)
                place, key = _Place(size, here[0] == here[1]), here
            place.add(*[rows[name].to_numpy() for name in ("userId", "movieId", "likes", "cell", "is_high")])
    if place is not None:
        yield from place.best(n)
