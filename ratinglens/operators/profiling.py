"""Profiling operators for any table: column kinds, summaries, correlations,
histograms, box plots, value counts, samples and series.

They take any DataFrame and discover numeric and text columns from its schema.
Numeric profiles skip NULL and NaN values. Exact quantiles are computed from
per-value counts and a distributed running total, so no task ever holds all
distinct values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ratinglens.operators.ordering import with_running_total
from ratinglens.session import checkpoint_root, materialize

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def column_kinds(df: DataFrame) -> list[tuple[str, str]]:
    """``(column, kind)`` for every numeric or text column, in schema order."""
    kinds = []
    for field in df.schema.fields:
        if isinstance(field.dataType, NumericType):
            kinds.append((field.name, NUMERIC))
        elif isinstance(field.dataType, StringType):
            kinds.append((field.name, CATEGORICAL))
    return kinds


def column_types(df: DataFrame) -> DataFrame:
    """``column, kind`` as a DataFrame: the choice lists of the custom analyses."""
    kinds = column_kinds(df)
    return df.sparkSession.createDataFrame(kinds, "column string, kind string")


def numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in column_kinds(df) if kind == NUMERIC]


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Only the numeric or only the categorical columns of ``df``."""
    return df.select(*[name for name, k in column_kinds(df) if k == kind])


def _clean_value(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, value`` with one row per non-NULL, non-NaN cell of ``cols``."""
    clean = df.select(*[_clean_value(c).alias(c) for c in cols])
    return (clean.unpivot([], list(cols), "column", "value")
            .where(F.col("value").isNotNull()))


def value_counts_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, value, k``: how often each non-NULL, non-NaN value occurs per column.

    One pass over ``df`` with partial aggregation; the result is as large as
    the number of distinct values, usually far smaller than the data.
    """
    return _long_values(df, cols).groupBy("column", "value").agg(F.count("*").alias("k"))


def _lay_out(counts: DataFrame) -> DataFrame:
    """Counts range-partitioned and sorted by ``column, value``, numbered and checkpointed."""
    checkpoint_root(counts.sparkSession)
    return (counts.orderBy("column", "value")
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_rowid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def _quantiles_from_counts(laid_out: DataFrame, cols: Sequence[str],
                           probs: Sequence[float]) -> DataFrame:
    """Exact quantiles from laid-out ``column, value, k`` rows (see :func:`exact_quantiles`)."""
    spark = laid_out.sparkSession
    # One row per (partition, column): bounded by partitions x columns.
    blocks = laid_out.groupBy("_part", "column").agg(F.sum("k").alias("block"))
    before = Window.partitionBy("column").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_part", "column", "block",
        F.coalesce(F.sum("block").over(before), F.lit(0)).alias("start"),
        F.sum("block").over(Window.partitionBy("column")).alias("n"))
    # Target ranks: the two neighbours of position p * (n - 1), 1-based.
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos) + 1
        targets += [F.struct(F.lit(i).alias("q"), F.lit("lo").alias("side"), lo.alias("rank"),
                             (pos - F.floor(pos)).alias("frac")),
                    F.struct(F.lit(i).alias("q"), F.lit("hi").alias("side"),
                             F.least(lo + 1, F.col("n")).alias("rank"),
                             (pos - F.floor(pos)).alias("frac"))]
    per_column = blocks.select("column", "n").distinct()
    wanted = per_column.select("column", "n", F.explode(F.array(*targets)).alias("t")).select(
        "column", "n", "t.*")
    # The block holding each target rank; only those blocks are scanned row by row.
    located = wanted.join(F.broadcast(blocks.drop("n")), "column").where(
        (F.col("rank") > F.col("start")) & (F.col("rank") <= F.col("start") + F.col("block")))
    needed = located.select("_part", "column").distinct()
    inside = Window.partitionBy("_part", "column").orderBy("_rowid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (laid_out.join(F.broadcast(needed), ["_part", "column"])
            .withColumn("cum", F.sum("k").over(inside)))
    hits = (rows.join(F.broadcast(located.select("_part", "column", "q", "side", "rank", "start",
                                                 "frac", "n")), ["_part", "column"])
            .where(F.col("start") + F.col("cum") >= F.col("rank"))
            .groupBy("column", "n", "q", "side", "frac").agg(F.min("value").alias("v")))
    picked = hits.groupBy("column", "n", "q", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi"))
    value = F.when(F.col("frac") == 0, F.col("lo")).otherwise(
        F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
    wide = picked.groupBy("column", "n").agg(
        *[F.max(F.when(F.col("q") == i, value)).alias(f"q{i}") for i in range(len(probs))])
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(wide, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.col(f"q{i}") for i in range(len(probs))])


def exact_quantiles(df: DataFrame, cols: Sequence[str],
                    probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)``.

    One row per column: ``column, n`` and ``q0, q1, ...`` for ``probs``; a
    column without values gives ``n`` 0 and NULL quantiles. Values are
    counted per distinct value first. The counts are range-partitioned in
    value order and checkpointed, block totals per partition locate the
    partition holding each wanted rank, and only those partitions get a
    running count, so no task ever holds all distinct values of a column.
    """
    counts = materialize(value_counts_by_column(df, cols))
    return _quantiles_from_counts(_lay_out(counts), list(cols), probs)


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    The data is read once, into per-value counts; the moments and the
    quartiles are computed from those counts.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    counts = materialize(value_counts_by_column(df, cols))
    k, v = F.col("k"), F.col("value")
    first = counts.groupBy("column").agg(
        F.sum(k).alias("count"), (F.sum(k * v) / F.sum(k)).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    # One row per column is broadcast.
    centred = counts.join(F.broadcast(first.select("column", "mean")), "column").groupBy(
        "column").agg(F.sum(k * F.pow(v - F.col("mean"), 2)).alias("ss"))
    moments = first.join(centred, "column").select(
        "column", "count", "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("ss") / (F.col("count") - 1))).alias("std"),
        "min", "max")
    quarts = _quantiles_from_counts(_lay_out(counts), cols, (0.25, 0.5, 0.75))
    return quarts.join(moments, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
        "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns: ``x, y, corr``.

    Each pair uses the rows where both values are present (not NULL or NaN);
    the result is NULL with fewer than two such rows or when either column is
    constant over them. Values are centred on their column mean (a scalar
    subquery), then one aggregation groups the rows by which columns are
    present - at most 2^k groups for k columns - and keeps plain sums of the
    values, squares and cross products, plus each column's min and max. Every
    pair's correlation is assembled from the groups where both columns are
    present, so the table is scanned twice whatever the number of pairs.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    clean = df.select(*[_clean_value(c).alias(c) for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols])
    centred = clean.select(*[(F.col(c) - means.select(c).scalar()).alias(c) for c in cols])
    mask = sum((F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
                for i, c in enumerate(cols)), F.lit(0))
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}
    sums = [F.count("*").alias("n")]
    for i, a in enumerate(cols):
        sums += [F.sum(z[a]).alias(f"s{i}"), F.min(a).alias(f"lo{i}"), F.max(a).alias(f"hi{i}")]
        for j in range(i, len(cols)):
            sums.append(F.sum(z[a] * z[cols[j]]).alias(f"p{i}_{j}"))
    groups = centred.groupBy(mask.alias("mask")).agg(*sums)
    # One row per null-pattern group and column pair (at most 2^k x k(k+1)/2
    # rows), kept where both columns are present; then one small aggregate.
    pair_rows = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            bits = (1 << i) | (1 << j)
            pair_rows.append(F.struct(
                F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(bits).alias("bits"),
                F.col("n").alias("n"), F.col(f"s{i}").alias("sa"), F.col(f"s{j}").alias("sb"),
                F.col(f"p{i}_{i}").alias("saa"), F.col(f"p{j}_{j}").alias("sbb"),
                F.col(f"p{i}_{j}").alias("sab"),
                F.col(f"lo{i}").alias("lo_a"), F.col(f"hi{i}").alias("hi_a"),
                F.col(f"lo{j}").alias("lo_b"), F.col(f"hi{j}").alias("hi_b")))
    rows = groups.select("mask", F.explode(F.array(*pair_rows)).alias("p")).select("mask", "p.*")
    both = F.col("mask").bitwiseAND(F.col("bits")) == F.col("bits")

    def when_both(c: str) -> Column:
        return F.when(both, F.col(c))

    per_pair = rows.groupBy("i", "j").agg(
        F.sum(when_both("n")).alias("n"), F.sum(when_both("sa")).alias("sa"),
        F.sum(when_both("sb")).alias("sb"), F.sum(when_both("saa")).alias("saa"),
        F.sum(when_both("sbb")).alias("sbb"), F.sum(when_both("sab")).alias("sab"),
        (F.min(when_both("lo_a")) == F.max(when_both("hi_a"))).alias("const_a"),
        (F.min(when_both("lo_b")) == F.max(when_both("hi_b"))).alias("const_b"))
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    corr = F.when((n >= 2) & ~F.col("const_a") & ~F.col("const_b") & (sxx * syy > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    names = F.array(*[F.lit(c) for c in cols])
    forward = F.struct(names[F.col("i")].alias("x"), names[F.col("j")].alias("y"), corr.alias("corr"))
    mirrored = F.struct(names[F.col("j")].alias("x"), names[F.col("i")].alias("y"), corr.alias("corr"))
    ordered = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, mirrored))
    return per_pair.select(F.explode(ordered).alias("c")).select("c.x", "c.y", "c.corr")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max with empty bins shown: ``bin, lo, hi, count``.

    Bins are half-open except the last, which also holds the maximum. A
    constant column is widened by 0.5 each way. Bounds come from a scalar
    subquery, so the values are never joined to a one-row table.
    """
    values = df.select(_clean_value(col).alias("v")).where(F.col("v").isNotNull())
    # One scalar subquery for both bounds; its repeated uses are computed once.
    bounds = values.agg(F.struct(F.min("v").alias("mn"), F.max("v").alias("mx"))).scalar()
    mn, mx = bounds["mn"], bounds["mx"]
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(bins - 1))
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count("*").alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lo"),
                    (lo + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def boxplot_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers within ``whis`` IQR, outlier count and ``n``, as one row.

    The column is read once into per-value counts; quartiles, whiskers and the
    outlier count all come from those counts.
    """
    counts = materialize(value_counts_by_column(df, [col]))
    q = _quantiles_from_counts(_lay_out(counts), [col], (0.25, 0.5, 0.75)).select(
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    quartiles = q.select(F.struct("q1", "q3")).scalar()
    q1, q3 = quartiles["q1"], quartiles["q3"]
    iqr = q3 - q1
    low_fence = q1 - F.lit(whis) * iqr
    high_fence = q3 + F.lit(whis) * iqr
    v, k = F.col("value"), F.col("k")
    whiskers = counts.agg(F.struct(
        F.min(F.when(v >= low_fence, v)).alias("low_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("high_whisker"),
        F.sum(k).alias("n"))).scalar()
    lw, hw = whiskers["low_whisker"], whiskers["high_whisker"]
    outliers = counts.agg(F.coalesce(F.sum(F.when((v < lw) | (v > hw), k)), F.lit(0))
                          .cast("bigint").alias("outliers"))
    return (q.select("q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
            .select("*", lw.alias("low_whisker"), hw.alias("high_whisker"),
                    outliers.select("outliers").scalar().alias("outliers"),
                    F.coalesce(whiskers["n"], F.lit(0)).cast("bigint").alias("n")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of every non-NULL value of ``col``: ``<col>, count``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count("*").alias("count")))


def top_values(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL values, ties by value: ``rank, <col>, count``."""
    order = [F.desc("count"), F.asc(col)]
    top = value_counts(df, col).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      col, "count")


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 1-based ``position``."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"),
                      *df.columns)


def column_series(df: DataFrame, col: str, order_by: Sequence[str]) -> DataFrame:
    """``position, value``: a column against its 1-based row position in ``order_by``.

    ``order_by`` names columns of ``df``, sorted ascending with NULL first and
    NaN after every number. The position comes from a distributed running
    count, never from a single-partition window.
    """
    rows = df.select(*order_by, F.col(col).alias("_value"))
    return (with_running_total(rows, list(order_by), name="position", keep=["_value"])
            .select("position", F.col("_value").alias("value")))


def line_chart_points(df: DataFrame, columns: Sequence[str], order_by: Sequence[str],
                      intervals: int = 1000) -> DataFrame:
    """``column, interval, position, value``: the points of ``columns`` that a line chart can show.

    Rows are put in ``order_by`` order, NULL first and NaN last, and their
    positions dealt to ``intervals`` of equal length. Each interval keeps a
    column's first, last, lowest and highest value, the latter two where they
    come first, so no peak or dip is lost and the result has at most four
    points per interval and column. NULL and NaN are no values.
    """
    rows = with_running_total(df.select(*dict.fromkeys([*order_by, *columns])), list(order_by))
    total = rows.count()
    interval = F.call_function("div", (F.col("position") - 1) * intervals, F.lit(max(total, 1)).cast("bigint")).cast("int")
    at, kept = F.col("position"), {}
    for name in columns:
        value = F.col(name).cast("double")
        is_value = value.isNotNull() & ~F.isnan(value)
        kept[name] = [
            F.min(F.when(is_value, F.struct(at.alias("position"), value.alias("value")))),
            F.max(F.when(is_value, F.struct(at.alias("position"), value.alias("value")))),
            F.min(F.when(is_value, F.struct(value.alias("value"), at.alias("position")))),
            F.max(F.when(is_value, F.struct(value.alias("value"), (-at).alias("position")))),
        ]
    points = rows.groupBy(interval.alias("interval")).agg(
        *[point.alias(f"{name}_{k}") for name, found in kept.items() for k, point in enumerate(found)])
    each = F.array(*[
        F.struct(F.lit(name).alias("column"), F.abs(F.col(f"{name}_{k}")["position"]).alias("position"), F.col(f"{name}_{k}")["value"].alias("value"))
        for name in columns for k in range(4)])
    return (points.select("interval", F.explode(F.array_distinct(each)).alias("p"))
            .where(F.col("p.position").isNotNull()).select("p.column", "interval", "p.position", "p.value"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01,
                    exact_below: int = 1000) -> int:
    """Estimated number of distinct non-NULL values of ``col``.

    HyperLogLog++ with relative standard deviation ``rsd``; when the estimate
    is below ``exact_below`` the exact count is returned instead, which is
    cheap at that size.
    """
    estimate = df.agg(F.approx_count_distinct(col, rsd).alias("n")).first()["n"]
    if estimate < exact_below:
        return df.agg(F.count_distinct(col).alias("n")).first()["n"]
    return estimate


def approx_quantiles(df: DataFrame, col: str,
                     probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (values that occur in the data) and the exact count.

    One row: ``q<p*100>`` per probability and ``n``. The rank error is at most
    ``n / accuracy``.
    """
    c = F.col(col)
    qs = F.percentile_approx(c, list(probs), accuracy)
    one = df.where(c.isNotNull()).agg(qs.alias("qs"), F.count("*").alias("n"))
    return one.select(*[F.col("qs")[i].alias(f"q{int(round(p * 100))}")
                        for i, p in enumerate(probs)], "n")
