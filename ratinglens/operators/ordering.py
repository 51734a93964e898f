"""Global positions and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead the
rows are range-partitioned and sorted by the ordering keys (``orderBy``), each
row gets its partition number and its index inside the partition, and the
result is checkpointed so both later passes see the same layout. The per-
partition totals are a table with one row per partition; their running sum
gives each partition's offset, and a row's position is its partition's offset
plus its own index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.session import checkpoint_root


def with_running_total(df: DataFrame, order_by: Sequence[Column | str],
                       weight: Column | str | None = None,
                       name: str = "position",
                       keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``: the running total of ``weight`` in ``order_by`` order.

    With no ``weight`` every row weighs 1 and ``name`` is the 1-based global
    row position. Rows tied on every ordering key get consecutive positions in
    an unspecified order. ``keep`` limits the columns carried past the sort
    (and written to the checkpoint); by default all are kept.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    w = F.lit(1).cast("bigint") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight)
    carried = list(keep) if keep is not None else list(df.columns)
    laid_out = (df.withColumn("_w", w)
                .orderBy(*order_by)
                .select(*carried, "_w")
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_rowid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # One row per partition: bounded by the partition count, not the data.
    parts = (laid_out.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
             .withColumn("_offset", F.coalesce(
                 F.sum("_part_total").over(
                     Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0)))
             .select("_part", "_offset"))
    joined = laid_out.join(F.broadcast(parts), "_part")
    if weight is None:
        # monotonically_increasing_id numbers the rows of partition p as
        # p * 2^33, p * 2^33 + 1, ...; the offset inside the partition
        # follows without another shuffle.
        inside = F.col("_rowid") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1
        out = joined.withColumn(name, F.col("_offset") + inside)
    else:
        inner = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        out = joined.withColumn(name, F.col("_offset") + F.sum("_w").over(inner))
    return out.drop("_w", "_part", "_rowid", "_offset")


def with_group_position(df: DataFrame, group_by: Sequence[str],
                        order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based row position within each group in ``order_by`` order.

    Equivalent to ``row_number()`` over ``partitionBy(group_by).orderBy(order_by)``
    but without putting a whole group into one task: the rows are
    range-partitioned by ``group_by + order_by`` across all tasks and
    checkpointed; a small table of per-(partition, group) block sizes gives
    each block's offset within its group.
    """
    checkpoint_root(df.sparkSession)
    laid_out = (df.orderBy(*group_by, *order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_rowid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # One row per (partition, group). With few large groups this is tiny; with
    # many small groups it grows with the groups, so the join below is left
    # to adaptive execution rather than forced to broadcast.
    blocks = laid_out.groupBy("_part", *group_by).agg(
        F.count("*").alias("_size"), F.min("_rowid").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("_part", *group_by, "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (laid_out.join(blocks, ["_part", *group_by])
            .withColumn(name, F.col("_offset") + F.col("_rowid") - F.col("_first") + 1)
            .drop("_part", "_rowid", "_first", "_offset"))
