"""Count the tokens a byte-pair tokenizer makes of a text, without making them.

Works for tokenizer files in the JSON layout of the `tokenizers` library whose
model is BPE over bytes with an end-of-word suffix, and whose text is composed
(NFC), lower-cased and cut into letters, digits and other characters, with
white space dropped. Words repeat, so each task keeps the counts of the pieces
it has seen; new pieces are merged together, as one ragged array of symbols:
every round applies each piece's best pair wherever it stands in the piece.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from ratinglens.llm.word_arrays import for_each_text

#: Pieces whose counts a task keeps; beyond that it starts afresh.
KEPT_PIECES = 1_000_000

#: Characters of a text worked on at once; it is cut at white space only.
TEXT_CHARS = 1 << 20

_NO_PAIR = np.iinfo(np.int64).max

# Control characters that Python takes for white space and the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


@cache
def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PairMerges:
    """Vocabulary and merge ranks of a tokenizer file, as arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self._check(spec)
        suffix = model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in _byte_characters()])
        self.last = np.array([vocab[c + suffix] for c in _byte_characters()])
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]])
        self.piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.counts: dict[str, int] = {}

    @staticmethod
    def _check(spec: dict) -> None:
        steps = [step["type"] for step in spec["normalizer"].get("normalizers", [])]
        cuts = [step["type"] for step in spec["pre_tokenizer"].get("pretokenizers", [])]
        if spec["model"]["type"] != "BPE" or not spec["model"]["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] or cuts != ["Split", "ByteLevel"]:
            raise ValueError("not a lower-casing byte-level BPE tokenizer with an end-of-word suffix")

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty piece once no pair can be merged."""
        lengths = np.array([len(piece) for piece in pieces])
        symbols = self.inner[np.frombuffer(b"".join(pieces), np.uint8)]
        symbols[np.cumsum(lengths) - 1] = self.last[[piece[-1] for piece in pieces]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        left = lengths.copy()
        rank = self._rank(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            at = np.flatnonzero((rank == best) & (rank != _NO_PAIR))
            # Of overlapping places, as in "aaa", every second one counts.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            left -= np.bincount(owner[at], minlength=len(left))
            keep = best != _NO_PAIR  # finished pieces leave
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._rank(symbols, owner, changed)
        return left

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the symbols at some places and the next ones in their piece."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[found] == pair) & (owner[at] == owner[after]) & (at < after)
        return np.where(known, self.ranks[found], _NO_PAIR)

    def learn(self, words: set[str]) -> None:
        """Add the token counts of words, which hold no white space."""
        plain: list[str] = []
        owner: list[int] = []
        counts = np.zeros(len(words), np.int64)
        for number, word in enumerate(words):
            parts = [word]
            if self.special and "<" in word:
                parts = self.special.split(word)
                counts[number] = len(parts) - 1
            for part in parts:
                # Character by character, a sigma has one lower case only.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found = self.piece.findall(lower)
                plain += found
                owner += [number] * len(found)
        if plain:
            distinct = {piece: i for i, piece in enumerate(dict.fromkeys(plain))}
            left = self.merge([piece.encode() for piece in distinct])
            np.add.at(counts, owner, left[[distinct[piece] for piece in plain]])
        self.counts.update(zip(words, counts.tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        total = [0] * len(texts)
        for part in _parts(texts):
            words = [regex.split(r"\s+", text) if _NOT_SPACE.search(text) else text.split() for _, text in part]
            new = set(chain.from_iterable(words)).difference(self.counts)
            if len(self.counts) + len(new) > KEPT_PIECES:
                self.counts.clear()
                new = set(chain.from_iterable(words))
            self.learn(new)
            for (number, _), own in zip(part, words, strict=True):
                total[number] += sum(map(self.counts.__getitem__, own))
        return total


def _parts(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """All texts with their numbers; one of over `TEXT_CHARS` characters comes in several parts, cut before white space."""
    yield [(number, text) for number, text in enumerate(texts) if text and len(text) <= TEXT_CHARS]
    for number, text in enumerate(texts):
        if text and len(text) > TEXT_CHARS:
            for part in re.finditer(rf"(?s).{{1,{TEXT_CHARS}}}[^ \n]*", text):
                yield [(number, part[0])]


@cache
def _tokenizer(path: str) -> PairMerges:
    return PairMerges(path)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text, without any added at its begin or end; 0 for null.

    `tokenizer_file` must be readable under this path on every executor.
    Special tokens written in a text count as one token each.
    """

    def work(texts: pa.Array) -> pa.Array:
        return pa.array(_tokenizer(tokenizer_file).count(texts.to_pylist()), pa.int64())

    return for_each_text(work, "long")(text)
