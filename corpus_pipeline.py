"""From raw documents to a training mix, in five stages.

Each stage is a function of a session, the documents left by the stage before,
and the data folder for tables besides documents. All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglens.llm.contamination import drop_contaminated
from ratinglens.llm.language import keep_known_languages
from ratinglens.llm.mixing import SourceMix
from ratinglens.llm.near_duplicates import drop_near_duplicates
from ratinglens.llm.queries import MIX_SHARE, MIX_WEIGHTS
from ratinglens.llm.repeated_passages import drop_repeats
from ratinglens.session import work_dir
from ratinglens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language of the labelled ones, such as those without letters or text."""
    return keep_known_languages(docs, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document has, and documents that hold nothing else."""
    return drop_repeats(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of text, mixed from the sources by weight."""
    return SourceMix(docs, MIX_WEIGHTS, MIX_SHARE).packed()


STAGES = [
    ("language ID", known_languages),
    ("near-duplicate removal", one_of_each),
    ("passage deduplication", new_passages),
    ("benchmark decontamination", clean_of_benchmark),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing down what each one leaves."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
