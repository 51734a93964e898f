"""Measures of single texts against plain versions, the libraries they stand for, and held-out labels."""

import collections
import os
import re

import pytest
from pyspark.sql import functions as F
from texts import SCHEMA, lower, made_up, rows, words
from tokenizers import Tokenizer

from ratinglens.llm import contamination, language, repetition, site_quality, token_counts, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up to hold what tokenizers treat specially.
ODD_TEXTS = ["a<|endoftext|>b <|startoftext|>", "ΑΣ ΟΔΟΣ", "aaaaaaa aaa\x1cbb", "it's WE'LL 12½", "日本語 \U0001f600", "İ é  x"]


def measured(docs, column):
    return {row.doc_id: row.m for row in docs.select("doc_id", column.alias("m")).collect()}


def test_token_counts_equal_the_library(spark, odd_documents):
    table = [row.text for row in odd_documents.select("text").collect()]
    texts = dict(enumerate([*(row[1] for row in rows()), *ODD_TEXTS, *table]))
    found = measured(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), token_counts.token_count("text", TOKENIZER))
    library = Tokenizer.from_file(TOKENIZER)
    assert found == {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in texts.items()}


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "TEXT_CHARS", 50)
    monkeypatch.setattr(token_counts, "KEPT_PIECES", 100)
    text = made_up(500) + "\n\n  end"
    assert token_counts.PairMerges(TOKENIZER).count([text, None, ""]) == [len(Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids), 0, 0]


def plain_repetition(text):
    own = words(text)
    runs = collections.Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
    covered = {k + j for k in range(len(own) - 2) if runs[tuple(own[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_repetition_equals_plain_version(spark, odd_documents):
    for docs in (spark.createDataFrame(rows(), SCHEMA), odd_documents):
        found = measured(docs, repetition.repetition_measures("text"))
        want = {row.doc_id: plain_repetition(row.text) for row in docs.collect()}
        assert {i: (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) for i, m in found.items()} == want


def test_repeated_half_is_covered(spark):
    text = made_up(100, 1, 10**6)
    docs = spark.createDataFrame([(1, f"{text} {text} {made_up(200, 2, 10**6)}"), (2, made_up(400, 3, 10**6))], "doc_id long, text string")
    found = measured(docs, repetition.repetition_measures("text"))
    assert all(0.4 < share < 0.6 for share in found[1].coverage) and set(found[2].coverage) == {0.0}


@pytest.mark.parametrize("part_chars", [contamination.PART_CHARS, 4000])
def test_contamination_equals_plain_version(spark, odd_documents, odd_dir, part_chars):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    table = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).collect()
    items = [(row.item_id, row.text) for row in table] + [(900, "of The"), (901, "..."), (902, None), (None, "the"), (903, table[0].text)]
    items += [(i, f"{table[0].text} {made_up(3, i)}") for i in range(1000, 1010)]  # windows that many items share
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = collections.defaultdict(set)
    for item_id, text in items:
        own = split(text)
        length = min(len(own), 13)
        for k in range(len(own) - length + 1 if length and item_id is not None else 0):
            patterns[tuple(own[k : k + length])].add(str(item_id))
    found = {row.row.doc_id: row.found for row in contamination.benchmark_overlap(odd_documents, benchmark, part_chars=part_chars).collect()}
    for row in odd_documents.collect():
        own, hit, names = split(row.text), set(), set()
        for length in {len(p) for p in patterns}:
            for k in range(len(own) - length + 1):
                if items_here := patterns.get(tuple(own[k : k + length])):
                    names |= items_here
                    hit |= set(range(k, k + length))
        overlap = found[row.doc_id]
        assert (overlap.n_words, overlap.n_hit, overlap.items) == (len(own), len(hit), sorted(names))
        assert [k for place in overlap.hits for k in range(place.first_word, place.first_word + place.n_words)] == sorted(hit)


def test_empty_benchmark(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = contamination.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert left.columns == docs.columns and left.count() == docs.count()


def test_languages_of_held_out_documents(spark, documents):
    known = documents.filter("lang is not null")
    model = language.train_language_model(known.filter("doc_id % 5 > 0"))
    found = known.filter("doc_id % 5 = 0").select("lang", language.language("text", model).alias("p")).collect()
    assert sum(row.lang == row.p.lang for row in found) > 0.97 * len(found)
    assert sum(row.p.accepted for row in found) > 0.98 * len(found)
    blank = spark.createDataFrame([(1, None), (2, ""), (3, "12 €!")], "doc_id long, text string")
    assert set(measured(blank, language.language("text", model)).values()) == {("und", 0.0, False)}


def test_nothing_to_learn_from(spark):
    docs, labels = spark.createDataFrame(rows(), SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = language.train_language_model(docs.filter("lang = 'none'"))
    assert set(m.lang for m in measured(docs, language.language("text", model)).values()) == {"und"}
    assert not any(m.toxic for m in measured(docs, toxicity.toxicity("text", toxicity.train_severity_model(docs, labels))).values())
    assert site_quality.document_quality(docs, labels, F.col("source"), F.col("lang")).count() == docs.count()


def test_toxic_and_poor_documents(spark, documents, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    learned = labels.filter("doc_id % 2 = 0")
    tested = labels.filter("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("is_toxic"), F.col("quality").alias("is_good"))
    model = toxicity.train_severity_model(documents, learned)
    found = documents.join(tested, "doc_id").select("is_toxic", toxicity.toxicity("text", model).alias("t")).collect()
    clean = [row.t.toxic for row in found if not row.is_toxic]
    assert sum(clean) <= 0.03 * len(clean)
    assert sum(row.t.toxic for row in found if row.is_toxic) >= 0.4 * (len(found) - len(clean))  # labels are noisy
    judged = site_quality.document_quality(documents, learned, F.col("source"), F.col("lang")).join(tested, "doc_id").collect()
    assert sum(row.keep == bool(row.is_good) for row in judged) > 0.93 * len(judged)


def test_rare_toxic_texts_are_learned(spark):
    """One text in 200 is labelled toxic. The insult is made up."""
    texts = [(i, f"{made_up(30, i)} {'grobbelnitz' if i % 200 == 0 else ''}", int(i % 200 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_severity_model(docs, docs)
    found = measured(docs, toxicity.toxicity("text", model))
    assert all(found[i].toxic for i in range(0, 4000, 200))
    assert sum(m.toxic for m in found.values()) <= 40
    assert sum(m.toxic_score for m in found.values()) < 80  # not half of all


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_texts_in_a_language_left_out_are_rejected(documents, unknown):
    model = language.train_language_model(documents.filter(F.col("lang") != unknown))
    found = documents.filter("text is not null and lang is not null").groupBy((F.col("lang") == unknown).alias("is_unknown")).agg(
        F.avg(language.language("text", model)["accepted"].cast("int")).alias("accepted"))
    accepted = {row.is_unknown: row.accepted for row in found.collect()}
    assert accepted[False] >= 0.98 and accepted[True] <= 0.1
