"""Run a named query from the command line.

    python -m pegwatch --list
    python -m pegwatch peg_zscore_population /data/landed --show 20
    python -m pegwatch daily_peg_summary /data/landed --out /data/reports/daily

``--out`` writes the result as Parquet to a new folder (an existing folder is
an error, never overwritten).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pegwatch.plans import queries


def _named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pegwatch", description="Run a pegwatch query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    named = _named_queries()
    if args.list or not args.query:
        for name in sorted(named):
            doc = (named[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.query not in named or not args.base_dir:
        parser.error("give a query name from --list and a base folder")

    from pegwatch.session import build_session

    spark = build_session(args.master)
    result = named[args.query](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
