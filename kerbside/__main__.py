"""Command line: run one job over a folder of stored tables, or a catch-up stream.

    python -m kerbside run QUERY TABLES [--out PATH] [--show N]
    python -m kerbside stream LANDING --base-log PATH --root DIR [--stage] [--calls]
    python -m kerbside list

``run`` writes the result as Parquet to ``--out`` (or shows the first rows); the
build job exits with status 1 when a data-quality check fails with an error.
Writing jobs need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kerbside.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kerbside")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream")
    stream.add_argument("landing")
    stream.add_argument("--base-log")
    stream.add_argument("--root", required=True)
    stream.add_argument("--stage", action="store_true")
    stream.add_argument("--calls", action="store_true")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    spark = SparkSession.builder.appName(f"kerbside-{args.command}").getOrCreate()
    if args.command == "stream":
        from kerbside.streaming.snapshots import SnapshotStream

        SnapshotStream(spark, args.landing, args.base_log, args.root, stage=args.stage, track_calls=args.calls).run_available()
        return 0
    if args.query == "build_reliability_tables":
        from kerbside.plans import build
        from kerbside.plans.chain import ReliabilityChain
        from kerbside.sources import storage

        chain = ReliabilityChain.from_tables(spark, args.tables)
        out = args.out or f"{storage.new_run_dir(spark, 'build_reliability_tables')}/tables"
        result = build.build_reliability_tables(spark, chain.snapshots, chain.reference, chain.journeys_input, out)
        result.row_counts.show(50, truncate=False)
        result.quality.where("status != 'pass'").show(50, truncate=False)
        return 1 if result.failed else 0
    df = available_jobs()[args.query](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
