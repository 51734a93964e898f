"""Distances and special words of sources against a plain version of their definition."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratinglens.llm import queries, source_divergence


def plain(rows, min_documents=3, top=200):
    rows = [tuple(value or "" for value in row) for row in rows]
    result = []
    for lang in {lang for _, lang, _ in rows}:
        counts, documents = defaultdict(Counter), Counter()
        for text, _, source in (row for row in rows if row[1] == lang):
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
            counts[source].update(terms)
            documents.update(set(terms))
        kept = {term for term, n in documents.items() if n >= min_documents}

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        p, q = {source: shares(count) for source, count in counts.items()}, shares(sum(counts.values(), Counter()))
        distance = lambda one, other: (one - other) ** 2 // other
        for source in counts:
            pairs = [(other, sum(distance(p[source][t], p[other][t]) for t in kept)) for other in counts if other != source]
            terms = [(t, distance(p[source][t], q[t])) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                result += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sources_of_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(tuple(row) for row in queries.source_word_audit(spark, data_dir).collect()) == plain(docs)


ROWS = [
    ("Apple pear apple", "en", "a"), ("apple PEAR été", "en", "a"), ("apple plum pear", "en", "b"), ("apple", "en", None), (None, "en", "c"), ("123 !", "en", "d"),
    ("apple plum plum plum", "en", "b"), ("seul", "fr", "a"), (None, None, None), ("x" * 100_000, "de", "a"), ("x" * 100_000, "de", "b"), ("x" * 100_000 + " y", "de", "b"),
]


def test_odd_rows_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", 1)
    docs = spark.createDataFrame([(*row, "x", 5) for row in ROWS], "text string, lang string, source string, item string, n int")
    for least, top in ((3, 200), (1, 1)):
        found = source_divergence.source_divergence(docs, least, top).collect()
        assert sorted(tuple(row) for row in found) == plain(ROWS, least, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0


def test_large_counts_are_exact():
    count, total = np.array([0, 7, 10**14, 10**14]), np.array([1, 10**14 + 3, 10**14 + 1, 3 * 10**14 - 1])
    assert source_divergence._shares(count, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(count, total)]
