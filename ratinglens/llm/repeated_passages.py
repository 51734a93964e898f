"""Remove passages that an earlier document has already, word for word.

Each document is a reference for those with a greater id. Its words are cut
into blocks that do not overlap, half as long as the shortest passage looked
for, so every such passage holds a whole block. The blocks are the anchors.
Every document is probed at every word; where a block is found that another
place has as well, the hit is extended: all runs of full length around it are
compared, and runs that follow each other make up the maximal exact repeat.

Documents are dealt to chunks, hashes to ranges. A chunk sends each range the
distinct hashes it has there, packed, and gets back those that matter. So a
passage that very many documents share is sent once per chunk, and no pairs of
documents are made. There are fewer ranges than chunks, and no empty
messages, so there are never more of them than words. The three passes over the texts read one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratinglens.llm.word_arrays import SPACED_WORDS, Words, rolling, run_starts, slices

#: Consecutive words that make a repeat.
WINDOW_WORDS = 50

#: Text bytes of the documents dealt to one chunk, about.
CHUNK_BYTES = 8_000_000

#: Text bytes for each range of hashes, about. Fewer ranges mean fewer and longer messages, but more memory.
RANGE_BYTES = 16_000_000

_RESULT = "doc_id long, text string, n_words long, repeats array<struct<first_word: long, n_words: long>>"

_LAST_ID = np.iinfo(np.int64).max


def _pieces(chunk: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of some of a chunk's texts at a time, and the ids of their documents."""
    ids, row = chunk["doc_id"].combine_chunks().fill_null(_LAST_ID).to_numpy(), 0
    for texts in slices(chunk["text"].combine_chunks()):
        yield Words(texts, SPACED_WORDS), ids[row : row + len(texts)]
        row += len(texts)


def _text(words: Words, start: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, start, side="right") - 1


def _join(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _per_hash(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the least id with each, and whether there are others."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    if not len(begin):
        return hashes, ids, np.zeros(0, bool)
    least = np.minimum.reduceat(ids, begin)
    return hashes[begin], least, least < np.maximum.reduceat(ids, begin)


def _places(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in an ordered array, and where those stand."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    known = ordered[at] == values
    return known, at[known]


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of `parts` equal ranges a hash is in."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _short(hashes: np.ndarray) -> np.ndarray:
    """31 bits of a hash that tell it from others in its range; the last bit is left free."""
    return hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of packed rows end to end, and the row of each."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), kind)
    return values, np.repeat(np.arange(len(rows)), [len(row) // values.itemsize for row in rows])


def _probe(parts: int, block: int) -> Callable[[pa.Table], pa.Table]:
    """Send every range its distinct runs of `block` words, and the anchors among them.

    Half of a hash is enough here, as hits are compared in full later. The
    free bit says that several of the chunk's documents have the run.
    """

    def probe(chunk: pa.Table) -> pa.Table:
        hashes, ids, anchors = [], [], []
        for words, documents in _pieces(chunk):
            start = run_starts(words.first, block)
            text = _text(words, start)
            hashes.append(rolling(words.hashes(), block)[start])
            ids.append(documents[text])
            anchors.append(hashes[-1][(start - words.first[text]) % block == 0])
        found, _, several = _per_hash(_join(hashes, np.uint64), _join(ids, np.int64))
        anchors = np.unique(_join(anchors, np.uint64))
        ranges = np.arange(parts + 1, dtype=np.uint64)
        cuts = np.searchsorted(_part(found, parts), ranges)
        sent = pa.table({
            "part": np.arange(parts), "chunk": np.full(parts, chunk["chunk"][0].as_py(), np.int64),
            "probes": _packed(_short(found) | several, cuts),
            "anchors": _packed(_short(anchors), np.searchsorted(_part(anchors, parts), ranges)),
        })
        return sent.filter(pa.array(np.diff(cuts) > 0))  # anchors are probes, too

    return probe


def _hits(part: pa.Table) -> pa.Table:
    """Tell each chunk which of its runs equal an anchor and stand in another document as well."""
    anchors = np.unique(_unpacked(part["anchors"], np.uint32)[0])
    documents, places = np.zeros(len(anchors), np.int64), []
    for message in part["probes"]:  # one at a time, as most probes equal no anchor
        probes = np.frombuffer(message.as_buffer(), np.uint32)
        known, place = _places(probes & np.uint32(0xFFFFFFFE), anchors)
        np.add.at(documents, place, 1 + (probes[known] & 1).astype(np.int64))
        places.append(place)
    hits = [anchors[place[documents[place] > 1]].tobytes() for place in places]
    answer = pa.table({"chunk": part["chunk"], "part": part["part"], "hits": pa.array(hits, pa.binary())})
    return answer.filter(pa.array([len(found) > 0 for found in hits], pa.bool_()))


def _extend(parts: int, window: int, block: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Send every range the full runs around hits, with the least document of the chunk that has them."""

    def extend(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        short, row = _unpacked(answers["hits"], np.uint32)
        live = np.unique(answers["part"].to_numpy()[row].astype(np.uint64) << np.uint64(32) | short)
        hashes, ids = [], []
        for words, documents in _pieces(chunk) if len(live) else ():
            of_word = words.hashes()
            start = run_starts(words.first, block)
            found = rolling(of_word, block)[start]
            hit = np.zeros(len(of_word) + 1, np.int64)
            hit[start + 1] = _places(_part(found, parts) << np.uint64(32) | _short(found), live)[0]
            before = np.cumsum(hit)
            start = run_starts(words.first, window)
            start = start[before[start + window - block + 1] > before[start]]
            hashes.append(rolling(of_word, window)[start])
            ids.append(documents[_text(words, start)])
        found, least, several = _per_hash(_join(hashes, np.uint64), _join(ids, np.int64))
        cuts = np.searchsorted(_part(found, parts), np.arange(parts + 1, dtype=np.uint64))
        sent = pa.table({
            "part": np.arange(parts), "chunk": np.full(parts, chunk["chunk"][0].as_py() if len(chunk) else 0, np.int64),
            "runs": _packed(found, cuts), "least": _packed(least, cuts), "several": _packed(several, cuts),
        })
        return sent.filter(pa.array(np.diff(cuts) > 0))

    return extend


def _owners(part: pa.Table) -> pa.Table:
    """Tell each chunk the first document with each run that an earlier document has, in the chunk or elsewhere."""
    runs, row = _unpacked(part["runs"], np.uint64)
    least, several = _unpacked(part["least"], np.int64)[0], _unpacked(part["several"], bool)[0]
    distinct, owner, _ = _per_hash(runs, least)
    owner = owner[np.searchsorted(distinct, runs)]
    asked = several | (owner < least)
    cuts = np.searchsorted(row[asked], np.arange(len(part) + 1))
    answer = pa.table({"chunk": part["chunk"], "runs": _packed(runs[asked], cuts), "owner": _packed(owner[asked], cuts)})
    return answer.filter(pa.array(np.diff(cuts) > 0))


def _remove(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Cut out all words covered by a run that an earlier document has."""

    def remove(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        runs, owner = _unpacked(answers["runs"], np.uint64)[0], _unpacked(answers["owner"], np.int64)[0]
        order = np.argsort(runs)
        runs, owner = runs[order], owner[order]
        texts, counts, repeats = [pa.array([], pa.string())], [], []
        for words, documents in _pieces(chunk):
            start = run_starts(words.first, window) if len(runs) else np.zeros(0, np.int64)
            known, place = _places(rolling(words.hashes(), window)[start], runs)
            start = start[known]
            start = start[owner[place] < documents[_text(words, start)]]
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + window, -1)
            removed = np.cumsum(change[:-1]) > 0
            texts.append(_without(words, removed))
            counts.append(words.counts)
            repeats += _stretches(words, removed)
        pa.default_memory_pool().release_unused()
        text = pc.if_else(pc.is_valid(chunk["text"]), pa.chunked_array(texts).combine_chunks(), None)
        return pa.table({
            "others": chunk["others"], "doc_id": chunk["doc_id"], "text": text, "n_words": _join(counts, np.int64),
            "repeats": pa.array(repeats, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
        })

    return remove


def _without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after them."""
    begin = words.start[removed]
    after = np.append(words.start, len(words.data))[1:]
    text_end = words.text_start[1:][_text(words, np.flatnonzero(removed))]
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, np.minimum(after[removed], text_end), -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.text_start].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[kept].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def _stretches(words: Words, removed: np.ndarray) -> list[list[dict]]:
    """Per text, where removed words begin and how many follow each other."""
    found: list[list[dict]] = [[] for _ in words.counts]
    for text in np.unique(_text(words, np.flatnonzero(removed))):
        own = np.diff(removed[words.first[text] : words.first[text + 1]].astype(np.int8), prepend=0, append=0)
        begin = np.flatnonzero(own > 0)
        lengths = np.flatnonzero(own < 0) - begin
        found[text] = [{"first_word": a, "n_words": n} for a, n in zip(begin.tolist(), lengths.tolist(), strict=True)]
    return found


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The documents `doc_id, text` and any other columns, without repeated passages.

    A word goes if it lies in a run of `window` words that also stands in a
    document with a smaller `doc_id`. All runs are judged on the texts as they
    came. Words are parted by white space, which stays as it was between words
    that are kept. Two columns are added or replaced: `n_words`, the words the
    text had, and `repeats`, an array of the places and lengths, in words, of
    what was removed. A null text stays null and has no words; a null `doc_id`
    counts as the greatest; rows with equal ids do not affect each other.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, block = 1 + size // range_bytes, (window + 1) // 2
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_words", "repeats")]
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // chunk_bytes)).alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`").alias(f"_{name}") for name in others)).alias("others"))
    chunks = dealt.groupBy("chunk")

    probes = chunks.applyInArrow(_probe(parts, block), "part long, chunk long, probes binary, anchors binary")
    hits = probes.groupBy("part").applyInArrow(_hits, "chunk long, part long, hits binary")
    runs = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(_extend(parts, window, block), "part long, chunk long, runs binary, least binary, several binary")
    owners = runs.groupBy("part").applyInArrow(_owners, "chunk long, runs binary, owner binary")
    result = chunks.cogroup(owners.groupBy("chunk")).applyInArrow(
        _remove(window), T.StructType([dealt.schema["others"], *T.StructType.fromDDL(_RESULT)]))
    columns = [F.col(f"others.`_{name}`").alias(name) if name in others else F.col(name) for name in docs.columns if name not in ("n_words", "repeats")]
    return result.select(*columns, "n_words", "repeats")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with the columns they came with. Those left without any word go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`").alias(f"_{name}") for name in others)).alias("row"))
    result = remove_repeats(packed)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["n_words"])
    return result.filter((F.col("n_words") == 0) | (removed < F.col("n_words"))).select(
        *[F.col(f"row.`_{name}`").alias(name) if name in others else F.col(name) for name in docs.columns])
