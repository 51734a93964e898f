"""Find benchmark test items inside documents (Wu-Manber multi-pattern search).

The patterns are all different runs of `window` consecutive words of the items.
The search looks at the last block of words under a window: a shift table tells
how far the window can move on without passing the end of any pattern, so most
words are never looked at. Where the shift is zero, the block's bucket names
the patterns that end in it. Those with the right beginning are compared word
by word. A pattern that many items share is held, and found, once.

Tasks hold the patterns of one part of the benchmark at a time. A benchmark of
many characters has several parts, which are searched for one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.word_arrays import ALPHANUMERIC_WORDS, Words, for_each_text, mix, ragged_range
from ratinglens.session import materialize

#: Consecutive words that make an overlap; shorter items count as a whole.
WINDOW_WORDS = 13

#: Words at a window's end that the shift table looks at.
BLOCK_WORDS = 3

#: Benchmark characters that tasks hold at a time, about.
PART_CHARS = 64_000_000

#: A document is contaminated if at least one in so many of its words is hit.
HIT_ONE_IN = 20

FOUND = "n_words long, n_hit long, items array<string>, hits array<struct<first_word: long, n_words: long>>"

_LANE = 64


@dataclass
class _Patterns:
    """All patterns of one length."""

    length: int
    words: np.ndarray  # word hashes of the items, end to end
    start: np.ndarray  # first word of each pattern, ordered by `keys`
    keys: np.ndarray  # see `_keys`
    owners: np.ndarray  # number of the set of items that have the pattern
    set_start: np.ndarray  # where each set of items begins in `set_items`
    set_items: np.ndarray
    shift: np.ndarray

    @property
    def block(self) -> int:
        return min(BLOCK_WORDS, self.length)

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks & np.uint64(len(self.shift) - 1)).astype(np.int64)


def _block_hash(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    value = np.zeros(len(end), np.uint64)
    for back in range(size):
        value = mix(value + words[end - back])
    return value


def _keys(words: np.ndarray, end: np.ndarray, length: int, block: int) -> np.ndarray:
    """The bucket of the block before each `end`, and within it, in the lower half, a hash of the whole pattern."""
    half = np.uint64(32)
    return _block_hash(words, end, block) >> half << half | _block_hash(words, end, length) >> half


class BenchmarkIndex:
    """Shift tables and buckets of a benchmark's patterns, one set per pattern length."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int = WINDOW_WORDS) -> None:
        self.items = sorted(set(item_ids))
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC_WORDS, lower=True)
        hashes, counts = words.hashes(), words.counts
        number = np.searchsorted(np.array(self.items, dtype=object), np.array(item_ids, dtype=object)) if item_ids else np.zeros(0, int)
        lengths = np.minimum(counts, window)
        self.groups = [
            self._group(int(length), hashes, words.first[:-1][lengths == length], counts[lengths == length], number[lengths == length])
            for length in np.unique(lengths[lengths > 0])
        ]

    @staticmethod
    def _group(length: int, hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, item: np.ndarray) -> _Patterns:
        runs = counts - length + 1
        start, item = ragged_range(first, runs), np.repeat(item, runs)
        whole = _block_hash(hashes, start + length - 1, length)
        order = np.lexsort((item, whole))
        start, item, whole = start[order], item[order], whole[order]
        other = np.concatenate([[True], whole[1:] != whole[:-1]])
        once = other | np.concatenate([[True], item[1:] != item[:-1]])
        start, item, begin = start[other], item[once], np.flatnonzero(other[once])
        # Patterns of the same items, such as those of a shared sentence, have one set of them.
        _, chosen, owners = np.unique(np.add.reduceat(mix(item.astype(np.uint64) + np.uint64(1)), begin), return_index=True, return_inverse=True)
        sizes = np.diff(begin, append=len(item))[chosen]

        size = min(BLOCK_WORDS, length)
        keys = _keys(hashes, start + length - 1, length, size)
        order = np.argsort(keys, kind="stable")
        most = length - size + 1
        slots = 1 << max(16, int(4 * len(start)).bit_length())
        found = _Patterns(
            length, hashes, start[order], keys[order], owners[order], np.concatenate([[0], np.cumsum(sizes)]),
            item[ragged_range(begin[chosen], sizes)], np.full(slots, most, np.uint8))
        for shift in range(most - 1, -1, -1):
            found.shift[found.slot(_block_hash(hashes, start + length - 1 - shift, size))] = shift
        return found

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, _Patterns]]:
        """For all patterns of one length, the first words of their occurrences within one text, and the numbers of the sets of items that have them."""
        for group in self.groups:
            end = self._candidates(group, hashes)
            low = np.searchsorted(group.keys, key := _keys(hashes, end, group.length, group.block), side="left")
            count = np.searchsorted(group.keys, key, side="right") - low
            start, pattern = np.repeat(end - group.length + 1, count), ragged_range(low, count)
            for word in range(group.length):
                same = hashes[start + word] == group.words[group.start[pattern] + word]
                start, pattern = start[same], pattern[same]
            text = np.searchsorted(first, start, side="right") - 1
            within = start + group.length <= first[text + 1]
            yield start[within], group.owners[pattern[within]], group

    @staticmethod
    def _candidates(group: _Patterns, hashes: np.ndarray) -> np.ndarray:
        """Last words of windows with shift zero. Many stretches of the words are searched side by side."""
        at = np.arange(group.length - 1, len(hashes), _LANE)
        stop = np.minimum(at + _LANE, len(hashes))
        found = [np.zeros(0, np.int64)]
        while len(at):
            shift = group.shift[group.slot(_block_hash(hashes, at, group.block))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found)

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Words, hit words, items found, and the places of the hit words, of every text."""
        words = Words(texts, ALPHANUMERIC_WORDS, lower=True)
        change = np.zeros(len(words.start) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for start, owners, group in self.occurrences(words.hashes(), words.first):
            np.add.at(change, start, 1)
            np.add.at(change, start + group.length, -1)
            sets = len(group.set_start) - 1
            text, owner = np.divmod(np.unique((np.searchsorted(words.first, start, side="right") - 1) * sets + owners), sets)
            sizes = group.set_start[owner + 1] - group.set_start[owner]
            pairs.append(np.repeat(text, sizes) * len(self.items) + group.set_items[ragged_range(group.set_start[owner], sizes)])
        text, item = np.divmod(np.unique(np.concatenate(pairs)), max(len(self.items), 1))
        found = _lists(text, len(texts), pa.array([self.items[i] for i in item], pa.string()))

        hit = np.cumsum(change[:-1]) > 0
        of_word = words.text_of_word()
        other = np.concatenate([[True], (hit[1:] != hit[:-1]) | (of_word[1:] != of_word[:-1])])[: len(hit)]
        begin = np.flatnonzero(other)
        lengths = np.diff(begin, append=len(hit))[hit[begin]]
        begin = begin[hit[begin]]
        places = pa.StructArray.from_arrays([pa.array(begin - words.first[of_word[begin]]), pa.array(lengths)], ["first_word", "n_words"])
        before = np.concatenate([[0], np.cumsum(hit)])
        hits = before[words.first[1:]] - before[words.first[:-1]]
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), pa.array(hits), found, _lists(of_word[begin], len(texts), places)], ["n_words", "n_hit", "items", "hits"])


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """One list per row, of the values that belong to it. They come in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _joined(a: Column, b: Column) -> Column:
    """What two parts of the benchmark have in common with a text, taken together."""
    places = F.array_sort(F.concat(a["hits"], b["hits"]))

    def add(merged: Column, place: Column) -> Column:
        last, end = F.element_at(merged, -1), place["first_word"] + place["n_words"]
        last_end = last["first_word"] + last["n_words"]
        longer = F.struct(last["first_word"].alias("first_word"), (F.greatest(last_end, end) - last["first_word"]).alias("n_words"))
        touches = (F.size(merged) > 0) & (place["first_word"] <= last_end)
        return F.when(touches, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))).otherwise(F.concat(merged, F.array(place)))

    hits = F.aggregate(places, F.filter(places, lambda place: F.lit(False)), add)
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda total, place: total + place["n_words"])
    return F.struct(a["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"), hits.alias("hits"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_chars: int = PART_CHARS) -> DataFrame:
    """For every document with a `text`: `row`, all its columns, and `found`, what it shares with the items `item_id, text` of a benchmark.

    `found` has the text's number of words, its words inside any pattern
    (`n_hit`), the sorted ids of the `items` found, and the places of the words
    that are `hits`. Words are runs of letters and digits of ASCII and of all
    characters outside it, A-Z in lower case. A null text has no words. Items
    without an id or without words are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    parts = 1 + size // part_chars
    found = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        search = for_each_text(BenchmarkIndex([row.item_id for row in rows], [row.text for row in rows], window).search, FOUND)(F.col("row.text"))
        if part == 0:
            found = found.select("row", search.alias("found"))
        else:  # written down, so that no task holds two parts
            found = materialize(found).select("row", "found", search.alias("more")).select("row", _joined(F.col("found"), F.col("more")).alias("found"))
    return found


def contaminated(found: Column) -> Column:
    """Whether `found` of `benchmark_overlap` says that enough of the text stems from the benchmark."""
    return (found["n_hit"] > 0) & (HIT_ONE_IN * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with the columns they came with. Those without text stay."""
    return benchmark_overlap(docs, benchmark).filter(~contaminated(F.col("found"))).select("row.*")
