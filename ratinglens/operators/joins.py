"""Joining a fact table to a dimension table.

Ratings reference the catalog by ``movieId``, and one movie may hold a large
share of all ratings. A shuffle join would send all of that movie's ratings to
one task, so the dimension is broadcast when its row count is proven small.
The bound is checked on the stored input's row count, which Parquet answers
from file footers without a scan. Above the bound the join shuffles, and
adaptive execution splits skewed partitions (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension sent to every executor. Catalog rows are about 100 bytes,
# so the bound keeps a broadcast near 50 MB: cheap to ship to a thousand
# executors and far below Spark's broadcast size limit.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    On a plain Parquet scan the count reads only the files' footers.
    """
    return df.count() <= limit


def dimension_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   size_source: DataFrame | None = None,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only under a checked row bound.

    ``size_source`` is the stored table ``dim`` is derived from without adding
    rows (for example the catalog before ``distinct``); counting it is cheap.
    """
    probe = size_source if size_source is not None else dim
    if bounded_rows(probe, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
