"""Quality rules: how much of a text lies inside repeated passages and lines.

For several lengths, every run of that many words gets a rolling hash. Runs
whose hash occurs more than once in a text are repeated, and the characters of
the words under them are the text's repetition coverage for that length. The
limits fall with the length, as a long repeated run is less likely by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglens.llm.word_arrays import SPACED_WORDS, Words, for_each_text, mix, rolling, run_starts

#: Largest share of word characters inside repeated runs, by words in a run.
COVERAGE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

#: Largest share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.2

#: Fewest words of a document worth keeping.
MIN_WORDS = 50

#: Largest percentage of words in three-word runs that occur more than once.
MAX_REPEAT_PERCENT = 50

SYMBOLS = "#*$%&|<>"

_LONGS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ", ".join(f"{name} long" for name in _LONGS) + ", dup_line_share double, coverage array<double>"

_SLOTS = 1 << 20
_SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS.encode()))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
    # Keys alone in their slot are unique; only the others need sorting.
    shared = np.flatnonzero(np.bincount(slots, minlength=_SLOTS)[slots] > 1)
    order = shared[np.argsort(keys[shared])]
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _in_repeated_runs(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of `length` words that occurs more than once in its text."""
    start = run_starts(first, length)
    text = np.searchsorted(first, start, side="right").astype(np.uint64)
    start = start[_repeated(rolling(hashes, length)[start] ^ mix(text))]
    change = np.zeros(len(hashes) + 1, np.int64)
    change[start] += 1
    change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and the word characters on them."""
    texts = len(words.first) - 1
    breaks = np.flatnonzero(words.data == 10)
    begin = np.sort(np.concatenate([words.text_start[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([words.text_start[1:], breaks]), kind="stable")
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    text = np.searchsorted(words.text_start, begin, side="right") - 1
    keys = words.hashes_between(begin, end) ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    chars = _sums(SPACED_WORDS[words.data] & _STARTS_CHARACTER[words.data])
    on_line = chars[end[again]] - chars[begin[again]]
    return np.bincount(text[again], minlength=texts), np.bincount(text[again], on_line, minlength=texts)


def measure(texts: pa.Array) -> pa.StructArray:
    """The measures of every text, as `repetition_measures` describes them."""
    words = Words(texts, SPACED_WORDS)
    hashes, first = words.hashes(), words.first
    chars = _sums(SPACED_WORDS[words.data] & _STARTS_CHARACTER[words.data])
    symbols = _sums(_SYMBOL_BYTES[words.data])
    bounds = words.text_start
    word_chars = chars[bounds[1:]] - chars[bounds[:-1]]
    of_word = chars[words.end] - chars[words.start]
    per_text = lambda values: (s := _sums(values))[first[1:]] - s[first[:-1]]
    lines, line_chars = _repeated_lines(words)
    least = np.maximum(word_chars, 1)
    coverage = np.stack([per_text(of_word * _in_repeated_runs(hashes, first, n)) / least for n in COVERAGE_LIMITS], axis=1)
    columns = [words.counts, word_chars, symbols[bounds[1:]] - symbols[bounds[:-1]], lines, per_text(_in_repeated_runs(hashes, first, 3))]
    offsets = np.arange(len(word_chars) + 1) * len(COVERAGE_LIMITS)
    return pa.StructArray.from_arrays(
        [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(line_chars / least), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(coverage.ravel()))],
        [*_LONGS, "dup_line_share", "coverage"],
    )


def repetition_measures(text: Column | str) -> Column:
    """Struct of a text's measures; all are zero for a null or empty text.

    `n_words`; `word_chars`, the characters in words; `n_symbols`, the
    characters that are one of `SYMBOLS`; `n_dup_lines`, the lines with a word
    that equal an earlier line; `n_repeat_words`, the words in three-word runs
    that occur more than once; `dup_line_share`, the share of word characters
    on repeated lines; `coverage`, the share inside repeated runs for each
    length of `COVERAGE_LIMITS`.
    """
    return for_each_text(measure, MEASURES)(text)


def base_failed(measures: Column) -> Column:
    """Too few words, or too many of them in repeated three-word runs."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"])


def too_repetitive(measures: Column) -> Column:
    """Whether any coverage is above its limit."""
    above = [measures["coverage"][i] > limit for i, limit in enumerate(COVERAGE_LIMITS.values())]
    return F.greatest(measures["dup_line_share"] > LINE_LIMIT, *above)
