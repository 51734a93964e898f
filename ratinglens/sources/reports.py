"""Report documents: a small result table written as one JSON document.

The document has the ``split`` layout that pandas reads with
``pd.read_json(path, orient="split")``: ``columns`` (names), ``index`` (0-based
row numbers) and ``data`` (one JSON array per row, in report order). Reports
are bounded summaries (top-k lists, per-year series), so a document is built
by one ordered aggregate and written as a single text file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _json_scalar(c: Column) -> Column:
    # to_json takes arrays, so wrap the value in one and drop the brackets.
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[(.*)\]$", "$1")


def report_document(report: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """One row with column ``document``: the report as split-layout JSON text."""
    cols = report.columns
    index = F.row_number().over(Window.orderBy(*order_by)) - 1
    rows = report.select(
        index.alias("i"),
        F.concat(F.lit("["), F.concat_ws(",", *[_json_scalar(F.col(c)) for c in cols]),
                 F.lit("]")).alias("row"))
    ordered = F.array_sort(F.collect_list(F.struct("i", "row")))
    columns_json = F.to_json(F.array(*[F.lit(c) for c in cols]))
    return rows.agg(ordered.alias("r")).select(F.concat(
        F.lit('{"columns":'), columns_json,
        F.lit(',"index":'), F.to_json(F.transform("r", lambda x: x["i"])),
        F.lit(',"data":['), F.concat_ws(",", F.transform("r", lambda x: x["row"])),
        F.lit("]}")).alias("document"))


def write_report(report: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write ``report`` as one JSON document at ``path``, replacing an earlier one."""
    (report_document(report, order_by).coalesce(1)
     .write.mode("overwrite").text(path))


def read_report_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read written reports back as ``report, row_index, row_json`` rows.

    ``row_json`` is a JSON object from the report's column names to the row's
    values. Reports with no rows give no rows.
    """
    frames = []
    for name, path in paths.items():
        doc = F.parse_json(F.col("value"))
        frames.append(
            spark.read.text(path)
            .select(F.lit(name).alias("report"),
                    F.variant_get(doc, "$.columns", "array<string>").alias("columns"),
                    F.variant_get(doc, "$.index", "array<int>").alias("idx"),
                    F.variant_get(doc, "$.data", "array<array<variant>>").alias("data"))
            .select("report", "columns",
                    F.explode(F.arrays_zip("idx", "data")).alias("r"))
            .select("report", F.col("r.idx").alias("row_index"),
                    F.concat(F.lit("{"), F.concat_ws(",", F.zip_with(
                        "columns", F.col("r.data"),
                        lambda c, v: F.concat(_json_scalar(c), F.lit(":"),
                                              F.to_json(v)))),
                        F.lit("}")).alias("row_json")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
