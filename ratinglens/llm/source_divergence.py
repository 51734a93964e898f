"""How far the sources of each language differ in their words, and which words make a source special.

Every source has a share for each term of its language, counted as if each term
occurred once more. Two sources differ by the sum over all terms of the squared
difference of their shares, relative to the other's. Shares are whole
billionths, so results are exact and do not depend on the order of summing.

The counts are a sparse matrix of sources and terms. It is multiplied with
itself row by row, as Gustavson's method does: a source walks through its terms,
and each term's list of other sources adds to one dense row of sums. Pairs of
entries are never sent out. Terms that one or both of the two sources lack have
a share too; their part comes from sums over each source alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.llm.word_arrays import Words, ragged_range, slices
from ratinglens.operators.joins import dimension_join
from ratinglens.session import materialize

#: Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 3

#: Special words listed of each source.
TOP_TERMS = 200

#: Entries of the matrix that are multiplied in one place, if the language has not very many sources.
BLOCK_ENTRIES = 20_000

#: Text bytes whose terms are counted together.
_COUNTED_BYTES = 8 << 20

#: Bytes of terms: letters and everything outside ASCII.
_LETTERS = np.array([chr(byte).isascii() and chr(byte).isalpha() or byte >= 128 for byte in range(256)])

# A billion as a product, so that shares of large counts stay within 64 bits.
_BILLION = (31_250, 32_000)

_COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences `n` of each term in each source of a language, and the documents `docs` that have it.

    Every language and source also has a row with no term, for those without any.
    Terms are runs of letters and characters outside ASCII, A-Z in lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"], _COUNTED_BYTES):
                yield from _counted(texts, batch["lang"].slice(start, len(texts)), batch["source"].slice(start, len(texts)))
                start += len(texts)

    named = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    return named.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _counted(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> Iterator[pa.RecordBatch]:
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    group, of_text = np.unique(langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy(), return_inverse=True)
    lang, source = np.divmod(group, len(sources.dictionary))

    words = Words(texts, _LETTERS, lower=True)
    letters = words.data[_LETTERS[words.data]]
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
    terms = pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    size = np.int64(max(len(terms.dictionary), 1))
    in_text, times = np.unique(words.text_of_word() * size + terms.indices.to_numpy(), return_counts=True)
    entry, at = np.unique(of_text[in_text // size] * size + in_text % size, return_inverse=True)
    total = np.zeros((2, len(entry)), np.int64)
    np.add.at(total[0], at, times)
    np.add.at(total[1], at, 1)
    row, term = np.divmod(entry, size)

    every = np.arange(len(group))
    for rows, found, n, with_it in ((row, terms.dictionary.take(pa.array(term)), *total), (every, pa.nulls(len(every), pa.string()), 0 * every, 0 * every)):
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang[rows])), sources.dictionary.take(pa.array(source[rows])), found.cast(pa.string()), pa.array(n), pa.array(with_it)],
            ["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column) -> Column:
    """One billionth and the share of one more than `count` in `total`, in whole billionths."""
    first, second = _BILLION
    rest = (count + 1) * F.lit(first)
    return 1 + F.call_function("div", rest, total) * second + F.call_function("div", rest % total * second, total)


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    first, second = _BILLION
    rest = (count + 1) * first
    return 1 + rest // total * second + rest % total * second // total


def _distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one - other) ** 2 // other


def source_distances(term: np.ndarray, source: np.ndarray, count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The distance of each source (row) from each other one (column) over some terms.

    `count` are the entries above zero of the matrix of `term` and `source`,
    both numbered from 0, and `total` the number that makes counts of each
    source to shares. With `z` for the share of an absent term, the distance of
    shares p and q is (z, z'), plus (p, z') - (z, z') for the terms of one
    source, plus (z, q) - (z, z') for those of the other, plus what is left to
    (p, q) for those of both.
    """
    order = np.argsort(term, kind="stable")
    term, source, count = term[order], source[order], count[order]
    length = np.bincount(term)
    start = np.cumsum(length) - length
    share, absent = _shares(count, total[source]), _shares(np.zeros_like(total), total)

    kinds, times = np.unique(np.stack([source, share]), axis=1, return_counts=True)  # most terms share a few small counts
    bounds = np.searchsorted(kinds[0], np.arange(len(total) + 1))
    entries = np.argsort(source, kind="stable")
    mine = np.searchsorted(source[entries], np.arange(len(total) + 1))
    found = np.zeros((len(total), len(total)), np.int64)
    for row, zero in enumerate(absent):
        neither = _distance(zero, absent)
        found[row] = neither * len(length)
        own = slice(bounds[row], bounds[row + 1])
        found[row] += ((_distance(kinds[1, own][:, None], absent) - neither) * times[own][:, None]).sum(axis=0)
        np.add.at(found[row], kinds[0], (_distance(zero, kinds[1]) - neither[kinds[0]]) * times)
        terms = entries[mine[row] : mine[row + 1]]
        at = ragged_range(start[term[terms]], length[term[terms]])
        p, q, other = np.repeat(share[terms], length[term[terms]]), share[at], source[at]
        np.add.at(found[row], other, _distance(p, q) - _distance(p, absent[other]) - _distance(zero, q) + neither[other])
    return found


def _compare(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of all pairs of different sources over the terms of one block."""
    sources = groups["name"].combine_chunks()
    terms = entries["term"].combine_chunks().dictionary_encode()
    found = source_distances(
        terms.indices.to_numpy().astype(np.int64), pa.compute.index_in(entries["source"].combine_chunks(), sources).to_numpy().astype(np.int64),
        entries["n"].to_numpy(), groups["total"].to_numpy())
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = groups["in"].combine_chunks().take(pa.array(np.zeros(len(one), np.int64)))
    return pa.table({"lang": lang, "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": found[one, other]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source has more of than its language.

    Takes `text, lang, source`, null as an empty string, and returns
    `lang, source, part, item, value, rank`. In the part `pair`, `item` is each
    other source of the language, and `value` how far this source is from it.
    In the part `term`, `item` is a term with a greater share here than in the
    whole language, the first `top` by their `value`. `rank` counts from 1 by
    falling value, equal ones by `item`. Rows are documents of their own, even
    if they are equal. Terms in less than `min_documents` documents of a
    language do not count; a language without others has distances of 0.
    """
    by_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).select(
        "*", F.sum("docs").over(by_term).alias("in_docs"), F.sum("n").over(by_term).alias("in_lang"), F.min("source").over(by_term).alias("first"))
    counts = materialize(counts.filter((F.col("in_docs") >= min_documents) | F.col("term").isNull()).drop("docs", "in_docs"))
    entries = counts.filter(F.col("term").isNotNull())

    is_new = F.col("term").isNotNull() & (F.col("source") == F.col("first"))
    groups = counts.groupBy("lang", "source").agg(
        F.sum("n").alias("n"), F.count("term").alias("entries"), F.count_if(is_new).alias("terms"))
    in_lang = Window.partitionBy("lang")
    vocabulary = F.sum("terms").over(in_lang)
    least = F.greatest(F.lit(BLOCK_ENTRIES), F.count("*").over(in_lang) ** 2)  # sums sent out are no more than entries
    groups = materialize(groups.select(
        "lang", "source", (F.col("n") + vocabulary).alias("total"), (F.sum("n").over(in_lang) + vocabulary).alias("lang_total"),
        F.ceil(F.sum("entries").over(in_lang) / least).alias("blocks")))

    placed = dimension_join(entries, groups, ["lang", "source"], "inner")
    block = F.pmod(F.xxhash64("term"), F.greatest("blocks", F.lit(1))).alias("block")
    blocks = groups.select(F.col("lang").alias("in"), F.col("source").alias("name"), "total", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("blocks", F.lit(1)) - 1)).alias("block"))
    sums = (
        placed.select("lang", "source", "term", "n", block).groupBy("lang", "block").cogroup(blocks.groupBy("in", "block"))
        .applyInArrow(_compare, "lang string, source string, item string, value long"))
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    here, everywhere = _share(F.col("n"), F.col("total")), _share(F.col("in_lang"), F.col("lang_total"))
    special = (
        placed.select("lang", "source", F.col("term").alias("item"), here.alias("p"), everywhere.alias("q")).filter("p > q")
        .select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best_first).alias("rank"))
    return ranked(pairs, "pair").union(ranked(special, "term").filter(F.col("rank") <= top))
