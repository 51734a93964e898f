"""The text operations applied to the tables of a data folder.

Every function takes a session and the folder, and returns one row per
document (or conversation, where said) of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.llm import (
    contamination,
    conversations,
    language,
    main_text,
    mixing,
    near_duplicates,
    repeated_passages,
    repetition,
    site_quality,
    source_divergence,
    token_counts,
    toxicity,
    whitening,
)
from ratinglens.sources.tables import read_table

#: Tokenizer whose tokens are counted, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"

#: Tokens that fit into a training sequence.
TOKEN_LIMIT = 2048

#: Least percentage of shared shingles within the reported groups of near duplicates.
GROUP_PERCENT = 85

#: Weights of the sources in turn, and the size of the mix as a share of all words.
MIX_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation once, in its longest form, rendered for training."""
    return conversations.render_conversations(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, next to its source's size and target."""
    return mixing.SourceMix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE).taken()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.language("text", model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, from its text and its site: the source, and the language section within it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return site_quality.document_quality(docs, labels, F.col("source"), F.col("lang"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many an earlier one has in a passage of 50 or more, and a digest of the others."""
    found = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["n_words"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(spaced, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), GROUP_PERCENT)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether they let it through."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", repetition.repetition_measures("text").alias("m"))
    failed = repetition.base_failed(F.col("m"))
    return found.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & ~repetition.too_repetitive(F.col("m"))).alias("kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stems from the benchmark, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contamination.contaminated(F.col("found")).alias("contaminated"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document's toxicity, by a model of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = docs.select("doc_id", toxicity.toxicity("text", toxicity.train_severity_model(docs, labels)).alias("t"))
    return found.select("doc_id", "t.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is too long for one training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = token_counts.token_count("text", tokenizer)
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page as plain text, and its length."""
    found = read_table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the principal components of all, every one with the same spread."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def source_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words special to each."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
