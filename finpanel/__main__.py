"""Command line: run one job over a folder of stored tables.

    python -m finpanel <job> <tables_dir> [--out PATH] [--show N] [--master URL] [--explain]
    python -m finpanel stream <stream> <source_dir> <table_dir> <checkpoint_dir> [--work DIR]

Without --out the first rows are printed; with --out the result is written as
Parquet. `python -m finpanel list` prints the job names. `stream` processes the
files that have arrived in `source_dir` (news_items or statement_lines rows as
Parquet) and stops; rerun it with the same checkpoint to continue.
"""

from __future__ import annotations

import argparse

from finpanel.plans.catalog import JOBS
from finpanel.session import build_session


STREAMS = ("ingest_news_stream", "news_stats_stream", "statement_panel_stream")


def run_stream(argv: list[str]) -> None:
    from finpanel.streaming import jobs as S

    parser = argparse.ArgumentParser(prog="finpanel stream")
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument("source_dir")
    parser.add_argument("table_dir")
    parser.add_argument("checkpoint_dir")
    parser.add_argument("--work", help="folder for the reduced rows of all batches")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    state = args.work or f"{args.table_dir.rstrip('/')}_state"
    paths = S.StreamPaths(args.source_dir, state, args.table_dir, args.checkpoint_dir)
    getattr(S, args.name)(spark, paths)
    S.read_table(spark, paths.table).show(20, truncate=False)


def main(argv: list[str] | None = None) -> None:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        run_stream(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="finpanel")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
