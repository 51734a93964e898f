"""Document quality from the text and from the site it stands on.

A logistic classifier judges each text by its shape. Sites add what it cannot
see: every host, and every path within a host, gets a posterior mean quality
from all its documents, labelled ones by their label and others by the
classifier. Hosts are shrunk towards the mean of all documents and paths
towards their host, the more the fewer documents they have; how much is
estimated from how far sites differ (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.samples import sample_per_label
from ratinglens.llm.word_arrays import SPACED_WORDS, Words, for_each_text

#: Labelled documents of each kind that the classifier is fitted on.
SAMPLE_PER_LABEL = 5000

#: Least posterior probability of good quality for a document to be kept.
KEEP_FROM = 0.5

#: Bounds on the number of documents a prior counts as.
PRIOR_DOCUMENTS = (2.0, 1000.0)

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "mark": np.isin(_BYTES, list(b".,;:'\"()-")),
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>!?{}[]=+~^_\\/@")),
    "line": _BYTES == 10,
}


def shape(texts: pa.Array) -> np.ndarray:
    """Per text: log of its words, their mean length, and the shares of several kinds of characters."""
    words = Words(texts, SPACED_WORDS)
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    size = np.diff(words.text_start)
    per_text = lambda values: (s := sums(values))[words.text_start[1:]] - s[words.text_start[:-1]]
    in_words = per_text(SPACED_WORDS[words.data])
    shares = [np.sqrt(per_text(kind[words.data]) / np.maximum(size, 1)) for kind in _KINDS.values()]
    return np.column_stack([np.log1p(words.counts), np.minimum(in_words / np.maximum(words.counts, 1), 30), *shares])


@dataclass
class ShapeClassifier:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the constant

    def chance(self, texts: pa.Array) -> pa.Array:
        x = (shape(texts) - self.center) / self.scale
        return pa.array(1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -8, 8))))


def train_shape_classifier(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_PER_LABEL) -> ShapeClassifier:
    """Logistic regression of `quality` (0 or 1) on text shape, on up to `size` labelled documents of each kind."""
    known = labels.select("doc_id", "quality").dropna()
    shares = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    chosen = sample_per_label(known, "quality", "doc_id", size)
    features = for_each_text(lambda texts: pa.array(list(shape(texts)), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", features("text").alias("x")).toPandas()
    columns = 2 + len(_KINDS)
    if rows.empty:
        return ShapeClassifier(np.zeros(columns), np.ones(columns), np.zeros(columns + 1))
    rows = rows.sort_values(["doc_id", "quality"])
    x, good = np.stack(rows.x), rows.quality.to_numpy(float) > 0
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack([(x - center) / scale, np.ones(len(x))])
    # Each kind counts by its share of all labels, whatever its share of the sample.
    weight = np.array([max(shares[q] / size, 1.0) for q in rows.quality])
    weights = np.zeros(columns + 1)
    for _ in range(25):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (chance - good)) + weights
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + np.eye(columns + 1)
        weights -= np.linalg.solve(bend, slope)
    return ShapeClassifier(center, scale, weights)


def _prior_documents(groups: DataFrame, mean: Column) -> Column:
    """Number of documents a prior counts as: mean * (1 - mean) over the variance between groups, less one."""
    share = F.col("good") / F.col("n")
    noise = F.avg(mean * (1 - mean) / F.col("n"))
    between = F.greatest(F.avg((share - mean) ** 2) - noise, F.lit(1e-6))
    least, most = PRIOR_DOCUMENTS
    return F.least(F.greatest(F.avg(mean * (1 - mean)) / between - 1, F.lit(least)), F.lit(most))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """Posterior mean quality `path_quality` of every `host, path` of rows `host, path, belief`.

    Null hosts and paths are groups of their own. `host_quality` and
    `all_quality` are what paths and hosts were shrunk towards.
    """
    paths = evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("belief").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg((F.sum("good") / F.sum("n")).alias("all_quality"))
    hosts = hosts.join(F.broadcast(total))  # one row
    strength = hosts.agg(_prior_documents(hosts, F.col("all_quality")).alias("strength"))
    hosts = hosts.join(F.broadcast(strength)).select(
        F.col("host").alias("of_host"), "all_quality",
        ((F.col("good") + F.col("strength") * F.col("all_quality")) / (F.col("n") + F.col("strength"))).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    strength = paths.agg(_prior_documents(paths, F.col("host_quality")).alias("strength"))
    return paths.join(F.broadcast(strength)).select(
        "host", "path", "all_quality", "host_quality",
        ((F.col("good") + F.col("strength") * F.col("host_quality")) / (F.col("n") + F.col("strength"))).alias("path_quality"))


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Columns `doc_id, text_quality, site_quality, quality, keep` for every document.

    `docs` has `doc_id, text`; `labels` has `doc_id, quality` (0 or 1, one row
    per document) for some of them. `text_quality` is the classifier's
    probability, `site_quality` the posterior of the document's path. `quality`
    adds the log odds of both, less those of all documents, which each of them
    holds already. A null text is judged like an empty one.
    """
    model = train_shape_classifier(docs, labels)
    judged = docs.select("doc_id", host.alias("host"), path.alias("path"), for_each_text(model.chance, "double")("text").alias("text_quality"))
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label"))
    evidence = judged.join(known, F.col("doc_id") == F.col("labelled"), "left").select("host", "path", F.coalesce("label", "text_quality").alias("belief"))
    sites = site_posteriors(evidence).withColumnsRenamed({"host": "of_host", "path": "of_path"})
    odds = lambda name: F.log(F.col(name) / (1 - F.col(name)))
    bounded = lambda name: F.least(F.greatest(F.col(name), F.lit(1e-4)), F.lit(1 - 1e-4))
    both = judged.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    both = both.withColumns({"site_quality": bounded("path_quality"), "all_quality": bounded("all_quality")})
    quality = 1 / (1 + F.exp(-(odds("text_quality") + odds("site_quality") - odds("all_quality"))))
    return both.select("doc_id", "text_quality", "site_quality", quality.alias("quality"), (quality >= KEEP_FROM).alias("keep"))
