"""Language identification from averaged subword embeddings.

A text's letters are cut into overlapping runs of 2 to 4 bytes. Each run is
hashed to one of a fixed number of embeddings, their average goes through a
linear softmax. Both layers are trained together by stochastic gradient
descent on a bounded sample. Part of the sample is kept back: it sets the
temperature that makes the score a probability, and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.samples import gathered, lists, sample_per_label
from ratinglens.llm.word_arrays import LOWER_CASE, for_each_text, text_bytes

#: Texts per language that the model is trained on.
SAMPLE_PER_LANGUAGE = 600

#: Share of texts, known or in a language left out, that may lie beyond the bounds between which rejection begins.
OUTSIDE_SHARE = 0.1

#: Share of a language's texts that must have a subword for the language to have it. Texts quote other languages.
COMMON_SHARE = 0.1

#: A text is taken to have so many more subwords of its language, so that very short ones are not rejected by chance.
ASSUMED_KNOWN = 10

#: What texts without any letter are said to be.
UNDETERMINED = "und"

GRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 15
DIMENSIONS = 16
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 0.5

PREDICTION = "lang string, score double, accepted boolean"

_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
_CLEAN = np.where(_LETTER, LOWER_CASE, 32).astype(np.uint32)
_STEP = np.uint32(2654435761)


def subwords(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each gram length, the buckets of all grams end to end, and where each text's begin (one entry more than texts)."""
    data, starts = text_bytes(texts)
    clean, letter = _CLEAN[data], _LETTER[data]
    found = []
    for size in GRAM_BYTES:
        count = max(len(data) - size + 1, 0)
        keys, inside = np.zeros(count, np.uint32), letter[1 : count + 1].copy() if size > 2 else letter[:count] | letter[1 : count + 1]
        for place in range(size):
            keys = keys * np.uint32(257) + clean[place : place + count]
        for back in range(1, size):  # no gram reaches into the next text
            cut = starts[1:-1] - back
            inside[cut[(cut >= 0) & (cut < count)]] = False
        buckets = ((keys + np.uint32(size)) * _STEP) >> np.uint32(32 - BUCKET_BITS)
        found.append((buckets[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(starts, count)]))
    return found


def _sum_rows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, zero where there are none."""
    sums = np.zeros((len(starts) - 1, values.shape[1]), np.float64)
    filled = starts[1:] > starts[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0)
    return sums


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, starts = text_bytes(texts)
    counts = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])
    found = counts[starts[1:]] > counts[starts[:-1]]
    for i in np.flatnonzero(~found & (starts[1:] > starts[:-1])):
        found[i] = any(map(str.isalpha, texts[i].as_py()))
    return found


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Two columns for each language: `weights` has each bucket's embedding, already multiplied by the softmax layer, and then whether the language has it.

    The softmax tells languages apart, but is as sure of a text in none of them.
    Such a text has many subwords that its supposed language lacks, and is
    rejected if its share of known ones is below `least_known`.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_known: float = 0.0

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language the probability, and the share of subwords that the language has."""
        total, count = np.zeros((len(texts), 2 * len(self.languages))), np.zeros((len(texts), 1))
        for buckets, starts in subwords(texts):
            total += _sum_rows(self.weights[buckets], starts)
            count[:, 0] += np.diff(starts)
        logits, known = np.hsplit(total, 2)
        return _softmax((logits / np.maximum(count, 1) + self.bias) / self.temperature), (known + ASSUMED_KNOWN) / (count + ASSUMED_KNOWN)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        (chances, known), letters = self.probabilities(texts), _has_letter(texts)
        best = chances.argmax(axis=1)
        score = np.where(letters, chances.max(axis=1), 0.0)
        names = np.array([*self.languages, UNDETERMINED], object)[np.where(letters, best, -1)]
        accepted = letters & (known[np.arange(len(best)), best] >= self.least_known)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])


def _features(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each text with their share of its grams."""
    found = subwords(texts)
    lists = []
    for text in range(len(texts)):
        buckets, counts = np.unique(np.concatenate([b[s[text] : s[text + 1]] for b, s in found]), return_counts=True)
        lists.append({"buckets": buckets, "shares": counts / max(counts.sum(), 1)})
    return pa.array(lists, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def train_language_model(labelled: DataFrame, size: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to the columns `doc_id, text, lang`; `doc_id` only chooses the sample of `size` texts per language.

    Each sampled text reaches the driver as its distinct buckets, of which
    there are at most `2 ** BUCKET_BITS`, however long it is.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    features = for_each_text(_features, "buckets array<int>, shares array<float>")
    sample = gathered(sample_per_label(usable, "lang", "doc_id", size).select("doc_id", "lang", features("text").alias("x")).select("doc_id", "lang", "x.*"))
    sample = sample.filter(pc.greater(pc.list_value_length(sample["buckets"]), 0))
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BUCKET_BITS, 2), np.float32), np.zeros(1))
    target = np.array([languages.index(name) for name in names])
    buckets, shares = lists(sample["buckets"]), lists(sample["shares"])
    random = np.random.default_rng(0)
    order = random.permutation(len(target))
    kept_back = order[: len(order) // 5]
    embeddings, layer, bias = _descend(buckets, shares, target, order[len(kept_back) :], len(languages), random)
    texts_with, fitted = np.zeros((1 << BUCKET_BITS, len(languages)), np.int32), order[len(kept_back) :]
    for i in fitted:
        texts_with[buckets[i], target[i]] += 1
    common = texts_with > COMMON_SHARE * np.bincount(target[fitted], minlength=len(languages))
    model = LanguageModel(languages, np.hstack([embeddings @ layer, common]).astype(np.float32), bias)
    if len(kept_back):
        logits, known = np.hsplit(np.stack([shares[i] @ model.weights[buckets[i]] for i in kept_back]), 2)
        _calibrate(model, logits + bias, known, target[kept_back])
    return model


def _descend(buckets: list, shares: list, target: np.ndarray, rows: np.ndarray, classes: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stochastic gradient descent on the cross entropy, with a step that falls to zero."""
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = random.normal(0, 0.1, (DIMENSIONS, classes)).astype(np.float32), np.zeros(classes, np.float32)
    steps = EPOCHS * -(-len(rows) // BATCH)
    for step in range(steps):
        if step % -(-len(rows) // BATCH) == 0:
            rows = random.permutation(rows)
        batch = rows[(at := step * BATCH % (-(-len(rows) // BATCH) * BATCH)) : at + BATCH]
        rate = LEARNING_RATE * (1 - step / steps)
        means = np.stack([shares[i] @ embeddings[buckets[i]] for i in batch])
        error = _softmax(means @ layer + bias)
        error[np.arange(len(batch)), target[batch]] -= 1
        back = error @ layer.T
        layer -= rate * means.T @ error / len(batch) * DIMENSIONS
        bias -= rate * error.mean(axis=0) * 0.1
        for i, slope in zip(batch, back, strict=True):
            # Shares are small, so each embedding's step is scaled up by the text's number of distinct grams.
            embeddings[buckets[i]] -= rate * np.sqrt(len(buckets[i])) * shares[i][:, None] * slope
    return embeddings, layer, bias


def _calibrate(model: LanguageModel, logits: np.ndarray, known: np.ndarray, target: np.ndarray) -> None:
    """Set the temperature of least cross entropy, and the share of known subwords that a text needs.

    To each text, the other languages are what a model without its own would
    know. The share needed is a quarter of the way from what most texts have
    then at most to what most have of their own language at least.
    """
    rows = np.arange(len(target))
    loss = {t: -np.log(_softmax(logits / t)[rows, target] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    model.temperature = float(min(loss, key=loss.get))
    own = np.arange(len(model.languages)) == target[:, None]
    least = np.quantile(known[own], OUTSIDE_SHARE)
    most = np.quantile(np.where(own, 0, known).max(axis=1), 1 - OUTSIDE_SHARE)
    model.least_known = float(min(least, most + (least - most) / 4))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of a text's language, the probability of it, and whether that is enough to accept it.

    A null text and one without letters are `und`, with score 0, and are not accepted.
    """
    return for_each_text(model.predict, PREDICTION)(text)


def keep_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Documents whose language is accepted, with the columns they came with, by a model of `labelled`."""
    return docs.filter(language("text", train_language_model(labelled))["accepted"])
