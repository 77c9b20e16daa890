"""Run one batch job over a folder of tables, or start the live counting job.

    python -m sightline daily_counts /data/captures /data/out/daily_counts
    python -m sightline live --group counters --rate-cap 500 --landed /data/topic \\
        --positions /data/offset_commits.parquet --out /data/out/live --checkpoint /data/checkpoints/live

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) come from spark-submit or the
environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import activity, counts, erasure, identity, messages, positions, report
from sightline.streaming import live as live_counts


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``job(spark, folder)`` of the batch plan modules, by name."""
    jobs = {}
    for module in (messages, counts, positions, activity, identity, report, erasure):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                jobs[name] = fn
    return jobs


def live(argv: Sequence[str]) -> int:
    """Start the live counting job of one consumer group and wait for it."""
    parser = argparse.ArgumentParser(prog="sightline live", description="Count a topic live, from a group's saved positions.")
    parser.add_argument("--group", required=True, help="consumer group")
    parser.add_argument("--rate-cap", type=int, default=500, help="most offsets per partition and batch")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="folder of landed record files")
    source.add_argument("--servers", help="Kafka bootstrap servers, with --topic and --partitions")
    parser.add_argument("--topic")
    parser.add_argument("--partitions", type=int)
    parser.add_argument("--positions", action="append", default=[], help="where positions were saved; may be repeated")
    parser.add_argument("--out", required=True, help="folder for counts, lines and positions")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", type=float, default=10, help="seconds between batches")
    parser.add_argument("--go-on-past-loss", action="store_true", help="start at the earliest record where positions are lost")
    parser.add_argument("--once", action="store_true", help="stop when all present records are counted")
    args = parser.parse_args(argv)
    if args.servers and not (args.topic and args.partitions):
        parser.error("--servers needs --topic and --partitions")
    spark = SparkSession.builder.appName("sightline-live").getOrCreate()
    job = live_counts.LiveCountJob(args.out, args.group, args.rate_cap)
    commits = live_counts.read_positions(spark, args.positions)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}
    keep = not args.go_on_past_loss
    if args.landed:
        query = live_counts.start_on_landed_files(spark, job, args.landed, commits, args.checkpoint, keep, trigger)
    else:
        query = live_counts.start_on_kafka(
            spark, job, args.servers, args.topic, args.partitions, commits, args.checkpoint, keep, trigger
        )
    query.awaitTermination()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["live"]:
        return live(argv[1:])
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="sightline", description="Run a capture analytics batch job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="where to write the result (Parquet); must not exist")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sightline-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.out)
    return 0
