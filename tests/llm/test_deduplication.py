"""Repeated passages and near duplicates against plain pairwise versions."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from texts import SCHEMA, lower, made_up, rows, words

from ratinglens.llm import near_duplicates, repeated_passages
from ratinglens.operators.components import connected_components


def kept_words(texts, window=50):
    first = {}
    for doc_id in sorted(texts):
        own = words(texts[doc_id])
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k : k + window]), doc_id)
    kept = {}
    for doc_id, text in texts.items():
        own = words(text)
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < doc_id for j in range(window)}
        kept[doc_id] = [word for k, word in enumerate(own) if k not in gone]
    return kept


def components(texts, percent=near_duplicates.SIMILAR_PERCENT):
    sets = {}
    for doc_id, text in texts.items():
        own = words(lower(text))
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    label = {doc_id: doc_id for doc_id in sets}
    linked = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("chunk_bytes, range_bytes", [(3000, 20_000), (3000, 300), (8_000_000, 64_000_000)])
def test_repeated_passages_equal_plain_version(spark, chunk_bytes, range_bytes):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = repeated_passages.remove_repeats(docs, chunk_bytes=chunk_bytes, range_bytes=range_bytes).collect()
    texts = {row[0]: row[1] for row in rows()}
    want = kept_words(texts)
    assert {row.doc_id: words(row.text) for row in found} == want
    for row in found:
        assert row.n_words == len(words(texts[row.doc_id]))
        assert row.n_words - sum(r.n_words for r in row.repeats) == len(want[row.doc_id])
        if not row.repeats:
            assert row.text == texts[row.doc_id]


def test_repeated_passages_on_tables(documents, odd_documents):
    for docs in (documents, odd_documents):
        texts = {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
        found = repeated_passages.remove_repeats(docs, chunk_bytes=400_000).collect()
        assert {row.doc_id: words(row.text) for row in found} == kept_words(texts)


def test_dropping_repeats_keeps_columns_and_documents_without_words(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = repeated_passages.drop_repeats(docs)
    assert left.columns == docs.columns
    kept = kept_words({row[0]: row[1] for row in rows()})
    assert {row.doc_id for row in left.collect()} == {row[0] for row in rows() if kept[row[0]] or not words(row[1])}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_plain_version(spark, percent):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = near_duplicates.near_duplicates(docs, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components({row[0]: row[1] for row in rows()}, percent)
    kept = near_duplicates.drop_near_duplicates(docs, percent)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in found if row.doc_id == row.component_id}


def test_copies_that_share_four_fifths_are_dropped(spark):
    """Of the 216 shingles in either text, 176 are in both: 81%."""
    stream = made_up(220, 8, 10**6).split()
    docs = spark.createDataFrame([(1, " ".join(stream[:200])), (2, " ".join(stream[20:]))], "doc_id long, text string")
    assert [row.doc_id for row in near_duplicates.drop_near_duplicates(docs).collect()] == [1]


def test_repeated_and_null_ids(spark):
    one, other, third = made_up(200, 1, 10**6), made_up(200, 2, 10**6), made_up(200, 3, 10**6)
    table = [(1, one), (1, one), (None, one), (2, f"{one} more"), (2, other), (None, third), (None, third), (None, f"{third} more"), (3, None), (None, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    left = [(row.doc_id, row.text and row.text.removesuffix(" more")) for row in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, one), (2, other), (None, third), (3, None), (None, None)], key=str)
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found) == [(0, 0)] * 4 + [(0, 1), (1, 1), (1, 1), (2, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("block, pivots", [(400_000, 16), (2000, 0), (2000, 1), (400, 2)])
def test_chain_of_near_copies_in_small_blocks(spark, monkeypatch, block, pivots):
    """Each text is similar to the next ones only, and the first and the last have nothing in common."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
    stream = made_up(700, 8, 10**6).split()
    texts = {i: " ".join(stream[6 * i : 6 * i + 200]) for i in range(60)} | {100 + i: made_up(200, 100 + i, 10**6) for i in range(5)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components(texts)


def test_group_of_copies_near_the_limit():
    """Copies of one text with changed words, many of them similar to the text but not to each other."""
    random, base, size = np.random.default_rng(1), made_up(200, 9, 10**6).split(), 250
    changed = [set(random.integers(0, 200, 1 + i % 3).tolist()) for i in range(size)]
    texts = pa.array([" ".join(f"x{random.integers(10**6)}" if k in places else word for k, word in enumerate(base)) for places in changed])
    sets = [np.frombuffer(found, np.uint64) for found in near_duplicates.shingle_sets(texts).to_pylist()]
    signatures = near_duplicates._signatures(near_duplicates.sketch(texts).field("signature"))
    found = near_duplicates.joined(signatures, sets, np.arange(size), np.ones(size, bool), 85)
    want = components(dict(enumerate(texts.to_pylist())), 85)
    assert 1 < len(set(found)) < size - 10
    assert [min(np.flatnonzero(found == label)) for label in found] == [want[i][1] for i in range(size)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0


def test_fewest_matches_keep_similar_pairs():
    random = np.random.default_rng(0)
    equal = np.repeat(np.arange(2000)[:, None] % 251, near_duplicates.HASHES, axis=1).astype(np.uint8)
    other = np.where(random.random(equal.shape) < 0.85, equal, equal + 1).astype(np.uint8)
    row = np.arange(len(equal))
    assert len(near_duplicates.likely_pairs(equal, other, row, row, 85)) == len(equal)
    assert len(near_duplicates.likely_pairs(equal, equal + 1, row, row, 85)) == 0


def test_connected_components(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 50 + i) for i in range(20)] + [(7, 7), (200, 201), (201, 200)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 50 for i in [*range(50, 70), 100]} | {200: 200, 201: 200}
