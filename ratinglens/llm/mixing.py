"""Mix sources of documents to target weights.

The words of each source are packed into blocks of fixed length, numbered from
0. The mix is a sequence of slots, cut into shards of equal length. How many
slots of a shard each source gets is drawn at random, in proportion to the
targets. A source's slots, counted over all shards, run through its blocks in
a pseudorandom order, and start again in another order when all are used up.
So any shard can be made alone, and two runs give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglens.session import materialize

#: Words in a block.
BLOCK_WORDS = 128

#: Blocks in an output shard.
SHARD_BLOCKS = 4096

#: Shards that have a source's proportional share together. Within them it is drawn at random.
GROUP_SHARDS = 64

#: How often a source may be repeated at most.
MAX_REPEATS = 2

#: Most sources in a mix; their sizes and targets are held by every task.
MAX_SOURCES = 100_000

#: Documents whose places in their source are computed together.
GROUP_DOCUMENTS = 2000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float = MAX_REPEATS) -> list[float]:
    """Share `total` words among sources by weight, none getting more than `repeats` times its size.

    What is above a source's limit is shared among the others, by weight again.
    """
    targets, open_ = [0.0] * len(sizes), [i for i, weight in enumerate(weights) if weight > 0]
    while open_:
        unit = max(total, 0.0) / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= repeats * sizes[i]]
        for i in full or open_:
            targets[i] = min(weights[i] * unit, float(repeats * sizes[i]))
            total -= targets[i] if full else 0
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def _random(*key: int) -> np.random.Generator:
    return np.random.default_rng(list(key))


def _shard_quota(slots: np.ndarray, size: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots of every source in one shard of `size` slots.

    The shards are halved again and again. As long as the halves are groups of
    `GROUP_SHARDS`, each source has its proportional share of both. Within such
    a group, what a source has in the left half is drawn without replacement
    from what it has in both, which is a multinomial draw given the group's total.
    """
    total = int(slots.sum())
    first, low, high = np.zeros_like(slots), 0, -(-total // size)
    while high - low > 1:
        groups = -(-(high - low) // GROUP_SHARDS)
        middle = low + groups // 2 * GROUP_SHARDS if groups > 1 else (low + high) // 2
        left_size = min(middle * size, total) - low * size
        if groups > 1:
            ends = [int(end) * left_size // int(slots.sum()) for end in np.cumsum(slots)]
            left = np.minimum(np.diff(ends, prepend=0), slots)
            left[np.argmax(slots - left)] += left_size - left.sum()
        else:
            left = _random(seed, low, high).multivariate_hypergeometric(slots, left_size, method="marginals")
        if shard < middle:
            slots, high = left, middle
        else:
            first, slots, low = first + left, slots - left, middle
    return first, slots


def _permuted(index: np.ndarray, size: int, *key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) puts some indexes: a Feistel network, walked until it is within range."""
    half = np.uint64(max((int(size - 1).bit_length() + 1) // 2, 1))
    mask, rounds = (np.uint64(1) << half) - np.uint64(1), _random(*key).integers(1, 1 << 63, 4, np.uint64) | np.uint64(1)
    value, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = value[outside] >> half, value[outside] & mask
        for step in rounds:
            mixed = (right + step) * step
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * step >> np.uint64(33)) & mask
        value[outside] = left << half | right
        outside = outside[value[outside] >= size]
    return value.astype(np.int64)


def _slots(spark: SparkSession, blocks: np.ndarray, slots: np.ndarray, size: int, seed: int) -> DataFrame:
    """Rows `shard, slot, source_no, block`: which block of which source fills every slot of the mix."""
    shards = -(-int(slots.sum()) // size)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for batch in batches for i in batch["id"]):
            first, count = _shard_quota(slots, size, shard, seed)
            source = np.repeat(np.arange(len(slots)), count)
            place = np.arange(len(source)) - np.repeat(np.cumsum(count) - count - first, count)
            turn, index = np.divmod(place, np.maximum(blocks[source], 1))
            block = np.zeros_like(index)
            for own, again in np.unique(np.column_stack([source, turn]), axis=0):
                rows = (source == own) & (turn == again)
                block[rows] = _permuted(index[rows], int(blocks[own]), seed, int(own), int(again))
            order = _random(seed, shard).permutation(len(source))
            yield pd.DataFrame({"shard": shard, "slot": np.arange(len(source)), "source_no": source[order], "block": block[order]})

    tasks = min(max(shards, 1), max(spark.sparkContext.defaultParallelism, shards // 64))
    return spark.range(0, shards, 1, tasks).mapInPandas(fill, "shard long, slot long, source_no long, block long")


class SourceMix:
    """A mix of the columns `doc_id, text, source` of some documents.

    `weights` are given to the sources in code point order, a null source
    last, and repeat if there are fewer weights than sources. The mix aims at
    `share` times the words of all documents. Documents without words are in
    no block. Rows that share a `doc_id` are separate documents.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0,
                 block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> None:
        self.block_words, self.shard_blocks, self.seed, self.spark = block_words, shard_blocks, seed, docs.sparkSession
        sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"))
        totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(MAX_SOURCES + 1).collect()
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"more than {MAX_SOURCES} sources")
        totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
        self.sizes = [row["size"] for row in totals]
        self.targets = source_targets(self.sizes, list(islice(cycle(weights), len(totals))), share * sum(self.sizes))
        self.documents = sum(row["n"] for row in totals)
        rows = [(i, row["source"], size, target) for i, (row, size, target) in enumerate(zip(totals, self.sizes, self.targets, strict=True))]
        #: `source_no, of_source, source_size, target`, one row per source.
        self.sources = self.spark.createDataFrame(rows, "source_no long, of_source string, source_size long, target double")
        #: `doc_id, text, size` and the columns of `sources`.
        self.sized = sized.join(F.broadcast(self.sources), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    def placed(self, sized: DataFrame) -> DataFrame:
        """The rows of `sized`, or what is left of its columns, that have words, and in `first` and `end` their place among the words of their source.

        Places come from running sums within small groups of documents and
        over the groups. No two documents of a source have the same.
        """
        groups = max(1, self.documents // GROUP_DOCUMENTS)
        grouped = sized.filter("size > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
        before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = grouped.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
        parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("part_begin"))
        within = Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
        first = F.col("part_begin") + F.coalesce(F.sum("size").over(within), F.lit(0))
        return grouped.join(parts, ["source_no", "part"]).withColumn("first", first).withColumn("end", F.col("first") + F.col("size")).drop("part", "part_begin")

    def _in_blocks(self, placed: DataFrame) -> DataFrame:
        """Each row once for every block that it has words in, from `start` on, `n_words` of them."""
        length = self.block_words
        spread = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / length), F.floor((F.col("end") - 1) / length))))
        spread = spread.withColumn("start", F.greatest("first", F.col("block") * length))
        return spread.withColumn("n_words", F.least("end", (F.col("block") + 1) * length) - F.col("start"))

    def pieces(self) -> DataFrame:
        """Rows `source_no, block, begin, doc_id, n_words, text`: the part of each document that lies in each block.

        `begin` is the place of its first word in the source.
        """
        words = F.regexp_extract_all("text", F.lit(rf"({_WORD}[\x20\x09-\x0D]*)"), 1)
        spread = self._in_blocks(self.placed(self.sized).select("source_no", "doc_id", words.alias("words"), "first", "end"))
        text = F.array_join(F.slice("words", (F.col("start") - F.col("first") + 1).cast("int"), F.col("n_words").cast("int")), "")
        return spread.select("source_no", "block", F.col("start").alias("begin"), "doc_id", "n_words", text.alias("text"))

    def slots(self) -> DataFrame:
        """Rows `shard, slot, source_no, block`."""
        blocks = np.array([-(-size // self.block_words) for size in self.sizes], np.int64)
        # A source's last block is short, which counts where there are few.
        wanted = np.round(np.array(self.targets) * blocks / np.maximum(self.sizes, 1)).astype(np.int64)
        full = np.array(self.targets) >= MAX_REPEATS * np.array(self.sizes)
        return _slots(self.spark, blocks, np.where(full, MAX_REPEATS * blocks, np.minimum(wanted, MAX_REPEATS * blocks)), self.shard_blocks, self.seed)

    def mixed(self) -> DataFrame:
        """The mix in pieces: `shard, slot` and the columns of `pieces`."""
        # Spark can't tell how many slots there are, and would send them all to every task.
        return self.slots().hint("merge").join(self.pieces(), ["source_no", "block"])

    def packed(self) -> DataFrame:
        """The mix in blocks: `shard, slot, source, n_words, doc_ids, text`, documents parted by a line break."""
        piece = F.struct("begin", "doc_id", "n_words", "text")
        blocks = self.mixed().groupBy("shard", "slot", "source_no").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
        text = F.array_join(F.transform("pieces", lambda p: F.rtrim(p["text"])), "\n")
        words = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["n_words"])
        return blocks.join(F.broadcast(self.sources), "source_no").select(
            "shard", "slot", F.col("of_source").alias("source"), words.alias("n_words"), F.col("pieces.doc_id").alias("doc_ids"), text.alias("text"))

    def taken(self) -> DataFrame:
        """For every document `doc_id, size, source_size, target`, and in `taken` how many of its words the mix has, repeats counted."""
        sized = materialize(self.sized.drop("text"))  # so texts are read once
        placed = materialize(self.placed(sized))
        blocks = self._in_blocks(placed.select("source_no", "first", "end"))
        taken = self.slots().hint("merge").join(blocks, ["source_no", "block"]).groupBy("source_no", "first").agg(F.sum("n_words").alias("taken"))
        columns = ["doc_id", "size", "source_size", "target"]
        found = placed.join(taken, ["source_no", "first"], "left").select(*columns, F.coalesce("taken", F.lit(0)).alias("taken"))
        return found.union(sized.filter("size = 0").select(*columns, F.lit(0).cast("long")))
