"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About `size` rows of every label, or all if there are fewer; rows without a label are left out.

    Rows are chosen by a hash of `key`, so the same table gives the same
    sample. The labels themselves are gathered on the driver: use it for
    classes, not for free text.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS))
    chosen: Column = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < int(_PARTS * min(1.0, size / count))))
    return rows.filter(chosen)


def gathered(rows: DataFrame) -> pa.Table:
    """A bounded sample on the driver, ordered by `doc_id`; its lists stay packed."""
    return rows.toArrow().combine_chunks().sort_by("doc_id")


def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The values of a list column, one array per row."""
    return [values.values.to_numpy(zero_copy_only=False) for chunk in column.chunks for values in chunk]
