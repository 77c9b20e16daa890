"""Running totals over all rows in a fixed pseudo-random order.

Rows are ordered by a hash of their id. The leading bits of the hash name one
of ``BUCKETS`` buckets, so a running total is the total of the earlier buckets
(a table of at most BUCKETS rows per group) plus a window inside one bucket.
No task ever orders a whole table or a whole group, the order does not depend
on how the rows are partitioned, and a lost task repeats with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS


def with_running_total(rows: DataFrame, order_by: list[str], amount: Column, into: str, per_group: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over all earlier rows (of the same ``group``).

    ``order_by`` names the columns that identify a row; rows equal in all of
    them are interchangeable. ``group`` must not be null. ``per_group`` holds one row
    for each group with further columns to attach; they travel with the bucket totals,
    so a group with most of the rows is still spread over many tasks. Columns
    starting with ``_run_`` are used inside.
    """
    key = F.xxhash64(*order_by)
    rows = rows.withColumn("_run_key", key).withColumn(
        "_run_bucket", F.shiftrightunsigned("_run_key", 64 - BUCKET_BITS)
    ).withColumn("_run_amount", amount)
    groups = [group] if group else []
    totals = rows.groupBy(*groups, "_run_bucket").agg(F.sum("_run_amount").alias("_run_total"))
    earlier = Window.partitionBy(*groups).orderBy("_run_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*groups, "_run_bucket", F.sum("_run_total").over(earlier).alias("_run_start"))
    if per_group is not None:
        starts = starts.join(per_group, group)
    within = (
        Window.partitionBy(*groups, "_run_bucket")
        .orderBy("_run_key", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce("_run_start", F.lit(0)) + F.coalesce("_run_within", F.lit(0))
    return (
        rows.withColumn("_run_within", F.sum("_run_amount").over(within))
        .join(starts, [*groups, "_run_bucket"])
        .withColumn(into, total)
        .drop("_run_key", "_run_bucket", "_run_amount", "_run_within", "_run_start")
    )
