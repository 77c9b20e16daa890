"""Consecutive pairs across task and batch boundaries, with one key holding most rows."""

import random

from sightline.operators.sequence import consecutive_pairs


def test_pairs_match_sorted_scan(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randrange(0, 400), rng.choice("abc")) for _ in range(3000)]
    rows += [(f"k{i}", rng.randrange(0, 50), rng.choice("ab")) for i in range(60) for _ in range(rng.randrange(1, 4))]
    df = spark.createDataFrame(rows, "k string, t bigint, c string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = sorted(tuple(r) for r in consecutive_pairs(df, "k", ["t", "c"], partitions=7).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    ordered = sorted(rows, key=lambda r: (r[0].encode(), r[1], r[2].encode()))
    want = sorted(
        (b[0], a[1], a[2], b[1], b[2]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0]
    )
    assert got == want


def test_empty_and_single_rows(spark):
    df = spark.createDataFrame([("a", 1, "x")], "k string, t bigint, c string")
    assert consecutive_pairs(df, "k", ["t", "c"], partitions=4).count() == 0
