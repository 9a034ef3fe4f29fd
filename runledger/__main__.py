"""Run one query by name: ``python -m runledger QUERY TABLES_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to a new folder.  ``python -m runledger --list`` names every query.
"""

from __future__ import annotations

import argparse
import inspect

from runledger import entrypoints
from runledger.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m runledger", description=__doc__)
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            print(f"{name:28s} {(queries[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; use --list")
    spark = build_session(args.master)
    df = queries[args.query](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
