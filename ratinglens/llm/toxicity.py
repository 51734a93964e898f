"""Toxicity as ordered severity grades, by cumulative-link regression.

A text's features are which words it has, hashed to a fixed number of buckets.
One weight per bucket gives a text one score; ordered thresholds on that score
separate the grades, so all thresholds share the weights. Most weights are
exactly zero (an L1 penalty), and only words with a weight are looked at when
texts are scored.

Labels say only whether a text is toxic. The grades are made from them: toxic
texts are split at the median share of words that hardly occur elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.samples import gathered, lists, sample_per_label
from ratinglens.llm.word_arrays import ALPHANUMERIC_WORDS, Words, for_each_text

#: Labelled texts of each kind, toxic and not, that the model is fitted on.
SAMPLE_PER_LABEL = 3000

#: Grades from 0, not toxic, to 2, severe.
GRADES = 3

#: Least score for a text to count as toxic; one without any telling word has 0.
TOXIC_FROM = 0.5

BUCKET_BITS = 20
MIN_TEXTS = 3
ROUNDS = 200
STEP = 0.3

#: L1 penalty; divided by the root of the number of texts of the rarer kind, as chance differences are.
PENALTY = 0.1

PREDICTION = "severity double, toxic_score double, toxic boolean"


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each text, with their number of occurrences."""
    words = Words(texts, ALPHANUMERIC_WORDS, lower=True)
    buckets, lists = _buckets(words), []
    for first, last in zip(words.first[:-1], words.first[1:], strict=True):
        found, counts = np.unique(buckets[first:last], return_counts=True)
        lists.append({"buckets": found, "counts": counts})
    return pa.array(lists, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1, ..., per text."""
        return _sigmoid(score[:, None] - self.thresholds)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC_WORDS, lower=True)
        buckets = _buckets(words)
        known = np.flatnonzero(self.weights[buckets])
        text = np.searchsorted(words.first, known, side="right") - 1
        pairs = np.unique(text * len(self.weights) + buckets[known])  # a word counts once per text
        text, bucket = np.divmod(pairs, len(self.weights))
        score = np.bincount(text, self.weights[bucket], minlength=len(texts))
        above = self.above(score)
        above[words.counts == 0] = 0
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0].copy()), pa.array(score >= TOXIC_FROM)], ["severity", "toxic_score", "toxic"])


def _grades(toxic: np.ndarray, text: np.ndarray, bucket: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Grade 0 for texts that are not toxic; 1 or 2 by the share of words typical of toxic texts."""
    of_toxic = np.bincount(bucket, toxic[text], minlength=bucket.max(initial=0) + 1)
    of_all = np.bincount(bucket, minlength=len(of_toxic))
    typical = (of_toxic >= MIN_TEXTS) & (of_toxic >= 0.9 * of_all)
    share = np.bincount(text, counts * typical[bucket], minlength=len(toxic)) / np.maximum(np.bincount(text, counts, minlength=len(toxic)), 1)
    middle = np.median(share[toxic > 0]) if toxic.any() else 0
    return np.where(toxic > 0, 1 + (share > middle), 0)


def train_severity_model(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_PER_LABEL) -> SeverityModel:
    """Fit a model to texts `doc_id, text` and labels `doc_id, toxic` (0 or 1).

    `size` labels of each kind are used; only they are sent to the documents,
    and each text reaches the driver as its distinct words' buckets.
    """
    known = labels.select("doc_id", "toxic").dropna()
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = sample_per_label(known, "toxic", "doc_id", size)
    features = for_each_text(_distinct_words, "buckets array<int>, counts array<int>")
    rows = gathered(
        docs.select("doc_id", "text").filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", features("text").alias("x")).select("doc_id", "toxic", "x.*"))
    weights, labelled = np.zeros(1 << BUCKET_BITS), rows["toxic"].to_pylist()
    if len(set(labelled)) < 2:
        return SeverityModel(weights, np.full(GRADES - 1, np.inf))
    toxic = np.array(labelled) > 0
    found = lists(rows["buckets"])
    text = np.repeat(np.arange(len(found)), [len(buckets) for buckets in found])
    bucket, counts = np.concatenate(found).astype(np.int64), np.concatenate(lists(rows["counts"]))
    grade = _grades(toxic.astype(float), text, bucket, counts)
    common = np.bincount(bucket, minlength=len(weights)) >= MIN_TEXTS
    used = common[bucket]
    names, column = np.unique(bucket[used], return_inverse=True)
    # Both kinds count the same, or words of few toxic texts could not outweigh the penalty.
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    penalty = PENALTY / np.sqrt(min(toxic.sum(), (~toxic).sum()))
    weights[names], thresholds = _fit(text[used], column, len(names), grade, importance, penalty)
    # Probabilities are for the share that toxic texts have of all labels.
    share = sum(count for label, count in shares.items() if label > 0) / sum(shares.values())
    return SeverityModel(weights, thresholds + np.log((1 - share) / share))


def _fit(text: np.ndarray, column: np.ndarray, columns: int, grade: np.ndarray, importance: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with an L1 penalty, by gradient steps scaled per weight (Adagrad)."""
    texts = len(grade)
    weights, seen = np.zeros(columns), np.full(columns, 1e-8)
    thresholds, seen_thresholds = np.arange(GRADES - 1, dtype=float), np.full(GRADES - 1, 1e-8)
    rows = np.arange(texts)
    for _ in range(ROUNDS):
        score = np.bincount(text, weights[column], minlength=texts)
        above = np.column_stack([np.ones(texts), _sigmoid(score[:, None] - thresholds), np.zeros(texts)])
        upper, lower = above[rows, grade], above[rows, grade + 1]
        slope = (upper + lower - 1) * importance  # of the loss by the score
        gradient = np.bincount(column, slope[text], minlength=columns)
        seen += gradient**2
        step = STEP / np.sqrt(seen)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        chance = np.maximum(upper - lower, 1e-9)
        pull = np.zeros((texts, GRADES + 1))
        pull[rows, grade] += upper * (1 - upper) / chance
        pull[rows, grade + 1] -= lower * (1 - lower) / chance
        gradient = importance @ pull[:, 1:-1]
        seen_thresholds += gradient**2
        thresholds = np.sort(thresholds - STEP * gradient / np.sqrt(seen_thresholds))
    return weights, thresholds


def toxicity(text: Column | str, model: SeverityModel) -> Column:
    """Struct of a text's expected severity grade, its probability of being labelled toxic, and whether its words say so.

    A null text and one without words have severity 0.
    """
    return for_each_text(model.predict, PREDICTION)(text)
