"""Order-insensitive comparison of query results with a tolerance on floats."""

import math
import os

import duckdb

TABLES = ("movie_catalog", "rating_history", "rating_log", "rating_stream",
          "rating_submissions", "poster_cache", "rec_store", "page_visits")


def data_root() -> str:
    """The folder that holds the tables in their different sizes."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 6)) if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or \
            isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> tuple[bool, str]:
    g = sorted((_norm(tuple(r)) for r in got), key=_key)
    w = sorted((_norm(tuple(r)) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b):
            return False, f"first difference: {a} vs {b}"
    return True, ""
