"""Command line: run a batch job, or start the ingestion or aggregation stream.

    python -m breakline job detect_breakouts --tables /data/market --out /data/out/scored
    python -m breakline job backfill_history --tables /data/market --out /data/out/history \\
        --set as_of=2025-02-01 --set files=/data/history
    python -m breakline ingest --root /data/live --message-dir /data/topics
    python -m breakline ingest --root /data/live --kafka broker:9092 --topics '.*'
    python -m breakline aggregate --root /data/live

Ingestion and aggregation are separate entry points, each with its own
checkpoints below ``--root``, so either can be stopped, redeployed and
resumed without the other. ``--once`` processes what is available and stops.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from breakline.plans import backfill, ingest, intraday, reports, scoring, warehouse
from breakline.session import use_utc
from breakline.streaming.aggregation import AggregationPaths, start_aggregation
from breakline.streaming.ingest import IngestPaths, start_ingestion
from breakline.streaming.sources import read_message_files, read_message_topics

JOB_MODULES = (scoring, reports, ingest, backfill, warehouse, intraday)


def batch_jobs() -> dict:
    """Public ``(spark, tables_dir)`` jobs of the plan modules, by name."""
    jobs = {}
    for mod in JOB_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                jobs[name] = fn
    return jobs


def ingest_paths(root: str) -> IngestPaths:
    root = root.rstrip("/")
    return IngestPaths(f"{root}/merged", f"{root}/quarantine", f"{root}/intraday", f"{root}/checkpoints/ingest")


def aggregation_paths(root: str) -> AggregationPaths:
    root = root.rstrip("/")
    return AggregationPaths(f"{root}/merged", f"{root}/daily", f"{root}/breakouts", f"{root}/checkpoints/aggregate")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="breakline")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run a batch job and write its result")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder of input Parquet tables")
    job.add_argument("--out", required=True, help="where to write the result")
    job.add_argument("--format", default="parquet")
    job.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as as_of=2025-02-01"
    )

    ing = sub.add_parser("ingest", help="bar topics -> merged bar stream, quarantine and intraday table")
    ing.add_argument("--root", required=True)
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--message-dir", help="folder of Parquet message files standing in for topics")
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    ing.add_argument("--topics", default=".*", help="topic pattern (Kafka)")
    ing.add_argument("--once", action="store_true")
    ing.add_argument("--interval", default="1 second")

    agg = sub.add_parser("aggregate", help="merged bar stream -> daily table -> breakouts table")
    agg.add_argument("--root", required=True)
    agg.add_argument("--delay", default="0 seconds", help="event-time watermark delay")
    agg.add_argument("--once", action="store_true")
    agg.add_argument("--state-partitions", type=int, help="state store partitions for per-ticker scoring")

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"breakline-{args.command}").getOrCreate()
    use_utc(spark)

    if args.command == "job":
        jobs = batch_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}")
        options = dict(pair.split("=", 1) for pair in args.set)
        unknown = options.keys() - inspect.signature(jobs[args.name]).parameters.keys()
        if unknown:
            parser.error(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
        jobs[args.name](spark, args.tables, **options).write.mode("overwrite").format(args.format).save(args.out)
        return 0

    if args.command == "ingest":
        if args.message_dir:
            raw = read_message_files(spark, args.message_dir)
        else:
            raw = read_message_topics(spark, args.kafka, args.topics)
        queries = start_ingestion(raw, ingest_paths(args.root), available_now=args.once, interval=args.interval)
    else:
        queries = start_aggregation(
            spark,
            aggregation_paths(args.root),
            delay=args.delay,
            available_now=args.once,
            state_partitions=args.state_partitions,
        )

    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
