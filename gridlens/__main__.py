"""Command line: run reports over a data folder.

    python -m gridlens list
    python -m gridlens run REPORT [REPORT ...] --data DIR [--out DIR] [--master local[8]]

Without ``--out`` the first rows are printed; with it each result is written
as Parquet to ``<out>/<report>``.
"""

from __future__ import annotations

import argparse
import sys

from gridlens.catalog import REPORTS
from gridlens.session import build_session
from gridlens.sources.sinks import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run reports")
    run.add_argument("reports", nargs="+")
    run.add_argument("--data", required=True, help="folder with <table>.parquet files")
    run.add_argument("--out", help="folder to write results to")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(REPORTS.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    unknown = [r for r in args.reports if r not in REPORTS]
    if unknown:
        parser.error(f"unknown report(s): {', '.join(unknown)}")
    spark = build_session(args.master)
    for name in args.reports:
        df = REPORTS[name](spark, args.data)
        if args.out:
            write_table(df, f"{args.out.rstrip('/')}/{name}")
            print(f"{name}: written to {args.out.rstrip('/')}/{name}")
        else:
            print(f"== {name}")
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
