"""Sinks and readers of the recommendation store.

A store holds one record per user: key ``user:<id>``, value a JSON list of
``{"movieId", "rating"}`` entries in rank order. Publishing replaces whole
lists, so a rerun or a retried task never appends to an old list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession


def write_store_table(records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole store table with ``records`` (``storeKey, storeValue``).

    Keys of users that are no longer published disappear with the old table.
    """
    (records.select("storeKey", "storeValue")
     .write.format(fmt).mode("overwrite").save(path))


def read_store_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a store table written by :func:`write_store_table`."""
    return spark.read.format(fmt).load(path).select("storeKey", "storeValue")


class KeyValueClient(Protocol):
    """The part of a key-value client (for example a Redis client) the sink uses."""

    def pipeline(self) -> Any: ...


def write_store_external(records: DataFrame,
                         client_factory: Callable[[], KeyValueClient],
                         batch_size: int = 500,
                         ttl_seconds: int | None = None) -> None:
    """Set every record in an external key-value store, one batch per round trip.

    Each executor task opens its own client with ``client_factory`` and sends
    ``SET key value [EX ttl]`` in pipelined batches. Setting is idempotent, so
    a retried task rewrites the same lists. Keys of users that are no longer
    published are not removed here: give them a ``ttl_seconds`` expiry or
    delete the keys that :func:`ratinglens.operators.serving.stale_store_keys`
    returns.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            if ttl_seconds:
                pipe.set(row.storeKey, row.storeValue, ex=ttl_seconds)
            else:
                pipe.set(row.storeKey, row.storeValue)
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    records.select("storeKey", "storeValue").foreachPartition(send)


def expire_store_keys(keys: DataFrame, client_factory: Callable[[], KeyValueClient],
                      ttl_seconds: int | None = None, batch_size: int = 500) -> None:
    """Expire (or, without ``ttl_seconds``, delete) the ``storeKey`` rows in an external store.

    Pass the keys :func:`ratinglens.operators.serving.stale_store_keys` finds
    after a publish, so users who dropped out stop being served old lists.
    Expiring or deleting a key twice is harmless, so retried tasks are safe.
    """
    def send(rows: Iterable) -> None:
        pipe = client_factory().pipeline()
        pending = 0
        for row in rows:
            if ttl_seconds:
                pipe.expire(row.storeKey, ttl_seconds)
            else:
                pipe.delete(row.storeKey)
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    keys.select("storeKey").foreachPartition(send)
