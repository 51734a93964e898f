"""Executors import the library from this checkout."""

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
