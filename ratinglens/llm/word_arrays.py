"""Words of many texts at once, as flat numpy arrays with one offset per text.

A batch of texts arrives as one Arrow string column. Its bytes are cut into
words by a table of 256 word bytes, and every word and every run of
consecutive words gets a 64-bit hash, so that comparing words or passages is
comparing integers. Texts are UTF-8; bytes of 128 and more can only be part of
a character outside ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = bytes([0x20, *range(0x09, 0x0E)])

#: Word bytes when words are separated by ASCII white space only.
SPACED_WORDS = np.array([byte not in SPACES for byte in range(256)])

#: Word bytes when words are letters, digits and everything outside ASCII.
ALPHANUMERIC_WORDS = np.array([chr(byte).isalnum() or byte >= 128 for byte in range(256)])

#: Maps each byte to itself, A-Z to a-z.
LOWER_CASE = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)

#: Text bytes worked on at once; one longer text is worked on alone.
SLICE_BYTES = 1 << 20

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, without collisions."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd step and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, step: np.uint64) -> None:
        self.step, self.inverse = step, np.uint64(pow(int(step), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, SLICE_BYTES + 64)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, step)]))
                for step in (self.step, self.inverse)
            )
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


class Words:
    """The words of a batch of texts.

    `data` holds the texts' bytes end to end; word `i` is
    `data[start[i]:end[i]]`; text `t` has the words `first[t]` to
    `first[t + 1] - 1`, so `first` has one entry more than there are texts.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> None:
        self.data, self.text_start = text_bytes(texts)
        if lower:
            self.data = LOWER_CASE[self.data]
        inside = word_bytes[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.text_start[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.text_start)
        self._sums: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return self.hashes_between(self.start, self.end)

    def hashes_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash per stretch of bytes."""
        up, down = _BYTES.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each text starts (one entry more than texts). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by its first word.

    Runs are taken over the flat array; `run_starts` tells which of them stay
    within one text. Empty when there are fewer words.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of `length` words that stay within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ragged_range(first[:-1], counts)


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), then the same for each further entry."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into pieces of at most `limit` text bytes, or a single longer text."""
    _, starts = text_bytes(texts)
    row = 0
    while row < len(texts):
        upto = int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1
        upto = min(max(upto, row + 1), len(texts))
        yield texts.slice(row, upto - row)
        row = upto


def for_each_text(work: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """A Spark function on a string column that applies `work` to one piece of a batch after the other."""

    @F.arrow_udf(returns)
    def on_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces = [work(piece) for piece in slices(texts)]
            yield pa.concat_arrays(pieces or [work(texts)])
        # The worker waits for other tasks, and should not hold on to freed memory meanwhile.
        pa.default_memory_pool().release_unused()

    return on_column
