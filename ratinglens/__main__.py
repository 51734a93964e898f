"""Run one named query over a data folder from the command line.

    python -m ratinglens list
    python -m ratinglens top_rated_action /data/ratings --show 10
    python -m ratinglens describe_numeric /data/ratings --out /data/out/describe

    python -m ratinglens sql /data/ratings --statement "SELECT count(*) FROM merged"

``sql`` answers any query over the views ``movies``, ``ratings`` and ``merged``.
``--out`` writes the result as Parquet (replacing the folder); otherwise the
first rows are printed. ``--conf key=value`` adds session settings, for
example ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratinglens.operators.reports import query_views
from ratinglens.plans import queries
from ratinglens.session import build_session
from ratinglens.sources.tables import movie_catalog, rating_history


def named_queries() -> dict:
    """Public functions of :mod:`ratinglens.plans.queries` taking ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__ or name == "entry_query":
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratinglens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="query name, 'sql' or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--statement", help="SQL text for 'sql'")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--conf", action="append", default=[], help="session setting key=value")
    args = parser.parse_args(argv)
    available = named_queries()
    if args.query == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query == "sql" and args.statement:
        available["sql"] = lambda spark, data_dir: query_views(
            movie_catalog(spark, data_dir), rating_history(spark, data_dir), args.statement)
    if args.query not in available or not args.data_dir:
        parser.error("give a query name from 'list' and a data folder")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"ratinglens-{args.query}", conf)
    result = available[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
