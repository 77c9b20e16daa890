"""Streaming job bodies run directly on batches cut from a table, copies and replays included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sightline import workspace
from sightline.plans import counts as PC
from sightline.sources import tables as T
from sightline.sources.topic import landed_stream
from sightline.streaming import counting, upsert
from tests.conftest import data_dir


def batches(spark, folder, n=3):
    """The landed rows (copies kept) cut into ``n`` batches by offset."""
    recs = T.capture_records(spark, folder)
    return [recs.where(F.pmod(F.col("offset"), F.lit(n)) == i) for i in range(n)]


def test_counting_job_keeps_the_batches_of_one_micro_batch_apart(spark):
    folder = data_dir("odd")
    job = counting.daily_job(workspace.new_run_dir(spark, "capped_test"))
    parts = [b.withColumn("batch_id", F.lit(i).cast("bigint")) for i, b in enumerate(batches(spark, folder))]
    for _ in range(2):  # the second time is a replay
        job.process(parts[0].union(parts[1]), 0)
        job.process(parts[2], 1)
    alone = counting.daily_job(workspace.new_run_dir(spark, "capped_test"))
    for i, b in enumerate(batches(spark, folder)):
        alone.process(b, i)
    assert sorted(counting.read_counts(spark, job).collect()) == sorted(counting.read_counts(spark, alone).collect())
    ranges = [sorted(counting.read_offsets(spark, j.output).collect()) for j in (job, alone)]
    assert ranges[0] == ranges[1]


def test_upsert_table_merges_and_compacts(spark):
    folder = data_dir("odd")
    table = upsert.DailyCountsTable(workspace.new_run_dir(spark, "upsert_test"), compact_every=2)
    process = upsert.upsert_job(table)
    parts = batches(spark, folder, n=5)
    for i, b in enumerate(parts):
        process(b, i)
        process(b, i)
    got = {(r[0], r[1], r[2]): r[3] for r in table.read(spark).collect()}
    want = {(r[0], r[1], r[2]): r[3] for r in PC.daily_counts(spark, folder).collect()}
    assert got == want
