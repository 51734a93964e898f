"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are compared by their sets of five-word shingles. Documents with
equal sets form a class and only one of each class is compared. Classes whose
MinHash signatures agree in a whole band are candidates. The signatures of a
candidate pair are compared a batch of hashes at a time; the pair is given up
as soon as the posterior probability that it is similar enough falls below
the chosen miss probability. Pairs that remain are decided on their full sets.

Groups of near copies can be large, and pairs of them are never sent out.
Classes that share bands, directly or over others, form a cluster. The members
of a cluster are dealt to blocks of bounded size, with their signatures and
packed shingle sets, and pairs are compared and decided there. A block returns
one row for each member that is linked. A cluster of several blocks is then
compared across them, leaving out pairs that are in one component already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.word_arrays import SPACED_WORDS, Words, for_each_text, mix, ragged_range, rolling
from ratinglens.operators.components import connected_components
from ratinglens.session import materialize

#: Least percentage of shared shingles, of all in either document, for a link.
SIMILAR_PERCENT = 80

SHINGLE_WORDS = 5

#: Two documents just similar enough agree in no band once in a million times.
BANDS, BAND_HASHES = 35, 5

#: Hashes in a signature; one byte of each is kept.
HASHES = 512

#: Hashes compared before the posterior is looked at again.
BATCH_HASHES = 32

#: Probability of similarity below which a pair is given up.
MISS_PROBABILITY = 1e-6

#: Shingles in one block, with so many added for each member.
BLOCK_SHINGLES, MEMBER_SHINGLES = 1_000_000, 100

#: Members of a cluster, chosen by a hash, that every block of it has at first.
PIVOTS = 16

_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_SKETCH = "n_shingles long, set_hash struct<a: long, b: long>, signature binary"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts end to end, and where each text's begin (one entry more than texts).

    A text of fewer than five words has one shingle of all of them.
    """
    words = Words(texts, SPACED_WORDS, lower=True)
    hashes, counts, first = words.hashes(), words.counts, words.first[:-1]
    number = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(number)])
    runs = np.concatenate([rolling(hashes, SHINGLE_WORDS), np.zeros(SHINGLE_WORDS, np.uint64)])
    found = runs[ragged_range(first, number)]
    for length in range(1, SHINGLE_WORDS):
        short = counts == length
        if short.any():
            found[starts[:-1][short]] = mix(rolling(hashes, length)[first[short]] + np.uint64(length))
    return found, starts


def _distinct(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which shingles are the first of their kind in their text."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = found ^ mix(text + np.uint64(1))
    order = np.argsort(keys)
    first = np.zeros(len(found), bool)
    first[order[np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])] if len(order) else order] = True
    return first


def sketch(texts: pa.Array) -> pa.StructArray:
    """Size and hash of each text's shingle set, and its signature."""
    found, starts = shingles(texts)
    once = _distinct(found, starts)
    filled = np.flatnonzero(np.diff(starts))
    at = starts[filled]
    number = np.zeros(len(texts), np.int64)
    sums = np.zeros((len(texts), 2), np.uint64)
    least = np.zeros((len(texts), HASHES), np.uint32)
    if len(filled):
        number[filled] = np.add.reduceat(once.astype(np.int64), at)
        for column, salt in enumerate((1, 2)):
            sums[filled, column] = np.add.reduceat(np.where(once, mix(found + np.uint64(salt)), np.uint64(0)), at)
        short = (found >> np.uint64(32)).astype(np.uint32)
        for column, factor in enumerate(_FACTORS):
            least[filled, column] = np.minimum.reduceat(short * factor, at)
    signature = ((least * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)
    return pa.StructArray.from_arrays(
        [
            pa.array(number),
            pa.StructArray.from_arrays([pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64))], ["a", "b"]),
            pa.array([row.tobytes() for row in signature], pa.binary()),
        ],
        ["n_shingles", "set_hash", "signature"],
    )


@cache
def least_matches(percent: int) -> list[int]:
    """After each batch of hashes, the fewest equal ones with which a pair is still likely enough to be similar."""
    similarity = (np.arange(10_000) + 0.5) / 10_000
    equal = similarity + (1 - similarity) / 256  # bytes of different hashes may be equal
    found = []
    for count in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        matches = np.arange(count + 1)[:, None]
        log = matches * np.log(equal) + (count - matches) * np.log1p(-equal)
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        similar = posterior[:, similarity >= percent / 100].sum(axis=1) / posterior.sum(axis=1)
        found.append(int(np.argmax(similar >= MISS_PROBABILITY)))
    return found


def likely_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of rows `left[a], right[b]` of two signature tables stay likely through all batches."""
    rows, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for batch, least in enumerate(least_matches(percent)):
        part = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
        matches = matches + (left[a[rows], part] == right[b[rows], part]).sum(axis=1)
        rows, matches = rows[matches >= least], matches[matches >= least]
    return rows


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text, packed."""
    found, starts = shingles(texts)
    return pa.array([np.unique(found[start:end]).tobytes() for start, end in zip(starts, starts[1:])], pa.binary())


def _clusters(classes: DataFrame) -> DataFrame:
    """Rows `id, component` of all classes that share a band with another one, directly or over others."""

    @F.arrow_udf("array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        signature = _signatures(column)
        found = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(signature), axis=0)
        for place in range(BAND_HASHES):
            found = mix(found << np.uint64(8) | signature[:, place : BANDS * BAND_HASHES : BAND_HASHES])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(signature) + 1) * BANDS, pa.int32()), pa.array(found.ravel().view(np.int64)))

    bands = classes.select(F.explode(hashed("signature")).alias("band"), "id")
    shared = bands.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(bands.join(shared, "band").select("a", F.col("id").alias("b")))


def _members(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes in clusters, with their shingle sets, the `members` of their cluster, and its number of `blocks`."""
    inside = classes.select("id", "n_shingles", "signature").join(_clusters(classes), "id").withColumnRenamed("component", "cluster")
    weight = F.sum(F.col("n_shingles") + MEMBER_SHINGLES)
    sizes = inside.groupBy("cluster").agg(F.count("*").alias("members"), F.ceil(weight / BLOCK_SHINGLES).alias("blocks"))
    placed = materialize(inside.drop("n_shingles").join(sizes, "cluster"))
    texts = docs.select(_key().alias("id"), "text").join(placed.select("id"), "id").dropDuplicates(["id"])
    return materialize(placed.join(texts.select("id", for_each_text(shingle_sets, "binary")("text").alias("shingles")), "id"))


def _components(members: DataFrame, percent: int) -> DataFrame:
    """Rows `id, component` of all members with a link."""
    own = F.pmod(F.xxhash64("id"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64(F.lit("pivot"), "id"), "members") < PIVOTS
    first = members.select(
        "*", F.col("id").alias("component"), F.lit(True).alias("asks"), F.explode(F.when(pivot, every).otherwise(F.array(own))).alias("block"))
    linked = materialize(_compared(first.withColumn("place", F.xxhash64("cluster", "block")), percent))
    divided = members.filter("blocks > 1")
    if divided.isEmpty():
        return linked.select("id", "component")

    parts = linked.filter("blocks > 1").select(F.col("component").alias("a"), F.col("id").alias("b"))
    labelled = divided.join(connected_components(parts), "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = labelled.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    labelled = labelled.join(largest, "cluster")
    others = labelled.filter(F.col("component") != F.col("largest"))
    groups = others.groupBy("cluster").agg(F.ceil(F.sum(F.length("shingles") / 8 + MEMBER_SHINGLES) / BLOCK_SHINGLES).alias("groups"))
    # Everyone outside the largest component is compared with all members, in places of one block and one group of them.
    group = F.pmod(F.xxhash64(F.lit("group"), "id"), "groups")
    answering = labelled.join(groups, "cluster").select(
        *labelled.columns, F.lit(False).alias("asks"), own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    asking = others.join(groups, "cluster").select(*labelled.columns, F.lit(True).alias("asks"), F.explode(every).alias("block"), group.alias("group"))
    second = answering.union(asking).withColumn("place", F.xxhash64("cluster", "block", "group"))
    more = _compared(second, percent).select(F.col("component").alias("a"), F.col("id").alias("b"))
    return linked.filter("blocks = 1").select("id", "component").union(connected_components(parts.union(more)))


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of each `place` that are linked there, as `id, component, blocks`; components are named by their least id."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            last = batch["place"][-1].as_py() if len(batch) else None
            if rest and (last is None or last == rest[0]["place"][0].as_py()):
                rest.append(batch)  # all of one place
                continue
            table = pa.Table.from_batches([*rest, batch]).combine_chunks()
            whole = int(np.searchsorted(table["place"].to_numpy(), last)) if len(table) else 0  # the last place may go on
            yield from _linked_by_place(table.slice(0, whole), percent)
            rest = table.slice(whole).combine_chunks().to_batches()
        if rest:
            yield from _linked_by_place(pa.Table.from_batches(rest).combine_chunks(), percent)

    columns = rows.select("place", "id", "component", "blocks", "asks", "signature", "shingles")
    return columns.repartition("place").sortWithinPartitions("place", "id").mapInArrow(compare, "id long, component long, blocks long")


def _linked_by_place(table: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    place = table["place"].to_numpy()
    bounds = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
    ids, components, asks = (table[name].combine_chunks().to_numpy(zero_copy_only=False) for name in ("id", "component", "asks"))
    for start, end in zip(bounds, bounds[1:]):
        sets = [np.frombuffer(found, np.uint64) for found in table["shingles"].slice(start, end - start).to_pylist()]
        signatures = _signatures(table["signature"].slice(start, end - start).combine_chunks())
        _, first, which, size = np.unique(
            joined(signatures, sets, components[start:end], asks[start:end], percent), return_index=True, return_inverse=True, return_counts=True)
        linked = start + np.flatnonzero(size[which] > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[start + first[which[linked - start]]]), table["blocks"].combine_chunks().take(pa.array(linked))],
            ["id", "component", "blocks"])


def joined(signatures: np.ndarray, sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """The `component` of each member once those with similar members are joined, at least one of the two in `asks`.

    Each member is compared with those after it in other components: by
    signatures first, then, where a pair stays likely, on their full sets.
    """
    component = np.unique(component, return_inverse=True)[1]
    sizes = np.array([len(found) for found in sets])
    starts = np.cumsum(sizes) - sizes
    kinds, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(kinds), bool)
    for one in range(len(sets) - 1):
        others = one + 1 + np.flatnonzero((component[one + 1 :] != component[one]) & (asks[one + 1 :] | asks[one]))
        others = others[likely_pairs(signatures, signatures, np.full(len(others), one), others, percent)]
        if not len(others):
            continue
        mine = shingle[starts[one] : starts[one] + sizes[one]]
        own[mine] = True
        begins = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(own[shingle[ragged_range(starts[others], sizes[others])]], begins, dtype=np.int64)
        own[mine] = False
        similar = others[100 * shared >= percent * (sizes[one] + sizes[others] - shared)]
        component[np.isin(component, component[similar])] = component[one]
    return component


def _key() -> Column:
    """A hash that tells rows apart by `doc_id` and text."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """For every document `key, doc_id, n_shingles, first`, where `first` has the `doc_id` and `key` of the one to keep of its group."""
    sketches = materialize(docs.select(_key().alias("key"), "doc_id", for_each_text(sketch, _SKETCH)("text").alias("s")).select("key", "doc_id", "s.*"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    classes = materialize(
        sketches.filter("n_shingles > 0").groupBy("set_hash", "n_shingles")
        .agg(F.min(row).alias("first"), F.first("signature").alias("signature"))
        .select("*", F.col("first.key").alias("id")))
    linked = materialize(classes.select("id", "first").join(_components(_members(docs, classes), percent), "id"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("of_all"))
    of_all = linked.join(firsts, "component").select("id", "of_all")
    by_set = classes.join(of_all, "id", "left").select("set_hash", "n_shingles", F.coalesce("of_all", "first").alias("first"))
    return sketches.select("key", "doc_id", "set_hash", "n_shingles").join(by_set, ["set_hash", "n_shingles"], "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("first", row).alias("first"))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """For every document `doc_id, text`: `doc_id, n_shingles, component_id, kept`.

    `component_id` is the least `doc_id` that can be reached over links, the
    document itself included; it is null if all of them are. `kept` marks the
    document that `drop_near_duplicates` leaves. Words are parted by white
    space, A-Z in lower case. Documents without words have no shingles and no
    links. Rows that share a `doc_id`, or have none, are documents of their
    own unless their texts are equal as well.
    """
    return _groups(docs, percent).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("key") == F.col("first.key")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with the columns it came with.

    It is the one with the least `doc_id`, null counting as the greatest; a
    hash of the text decides between equal ids. Of rows with equal `doc_id`
    and text, null or not, any one stands for all.
    """
    # The columns are packed, as any name of a new one could be taken.
    rows = docs.select(_key().alias("key"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    others = _groups(docs, percent).filter(F.col("key") != F.col("first.key")).select("key").distinct()
    return rows.dropDuplicates(["key"]).join(others, "key", "left_anti").select("row.*")
