"""Topic positions: extents, neighbours, gaps, rate-capped batches and saved positions.

A topic partition can hold far more records than one task should sort, so
nothing here orders a whole partition in one window. Ordered work is done
per *block* of ``block`` consecutive offsets (bounded size), and the
neighbour across a block boundary comes from a small per-block summary.
Tables that are small by construction (one row per partition, per block or
per consumer group and partition) are written once; Spark then knows their size
and broadcasts them if they are small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline import workspace

PARTITION_KEY = ["topic", "partition"]
POSITION = ["topic", "partition", "offset"]

# Offsets per block for ordered work inside a partition.
DEFAULT_BLOCK = 1_000_000


def computed_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared workspace and return the written table.

    Used for small join sides. Spark knows the size of a written table in bytes and
    broadcasts it if it is small enough.
    """
    return workspace.materialize(df, workspace.new_run_dir(df.sparkSession, "small_sides"))


def distinct_offsets(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per present position (landed copies collapse)."""
    return records.select(*POSITION, *extra).distinct()


def partition_extents(positions: DataFrame, time_col: str | None = "timestamp") -> DataFrame:
    """Per partition: first offset, next offset (last + 1), distinct offsets, time range."""
    aggs = [
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
    ]
    if time_col:
        aggs += [F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")]
    return positions.groupBy(*PARTITION_KEY).agg(*aggs)


def with_previous_offset(positions: DataFrame, carry: Sequence[str] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``previous_offset``: the next lower present offset in the same partition.

    ``positions`` must hold each position once. Columns in ``carry`` are also
    copied from that previous row as ``previous_<name>``. Null for the first
    offset of a partition.
    """
    blk = positions.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    w = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset")
    inner = blk.withColumn("previous_offset", F.lag("offset").over(w))
    for c in carry:
        inner = inner.withColumn(f"previous_{c}", F.lag(c).over(w))

    # The first row of a block takes its neighbour from the last present
    # offset of the nearest earlier non-empty block of the partition.
    summary = blk.groupBy(*PARTITION_KEY, "_block").agg(F.max("offset").alias("_block_last"))
    wb = Window.partitionBy(*PARTITION_KEY).orderBy("_block")
    summary = summary.select(
        *PARTITION_KEY, "_block", F.lag("_block_last").over(wb).alias("_carry_offset")
    ).where(F.col("_carry_offset").isNotNull())

    summary = computed_once(summary)

    firsts = inner.where(F.col("previous_offset").isNull())
    rest = inner.where(F.col("previous_offset").isNotNull())
    firsts = firsts.drop("previous_offset", *[f"previous_{c}" for c in carry]).join(
        summary, [*PARTITION_KEY, "_block"], "left"
    )
    if carry:
        # Only the last row of each block is ever carried: pick those rows
        # with a join against the small summary before joining the firsts.
        lasts = summary.select(*PARTITION_KEY, F.col("_carry_offset").alias("offset"))
        prev_rows = positions.join(lasts, POSITION, "left_semi").select(
            *PARTITION_KEY,
            F.col("offset").alias("_carry_offset"),
            *[F.col(c).alias(f"previous_{c}") for c in carry],
        )
        firsts = firsts.join(prev_rows, [*PARTITION_KEY, "_carry_offset"], "left")
    firsts = firsts.withColumnRenamed("_carry_offset", "previous_offset")
    cols = positions.columns + ["previous_offset"] + [f"previous_{c}" for c in carry]
    return rest.select(*cols).unionByName(firsts.select(*cols))


def offset_gaps(positions: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between a partition's first and last offset."""
    linked = with_previous_offset(positions.select(*POSITION), block=block)
    gaps = linked.where(F.col("offset") - F.col("previous_offset") > 1)
    return gaps.select(
        *PARTITION_KEY,
        (F.col("previous_offset") + 1).alias("gap_start"),
        F.col("offset").alias("gap_end"),
        (F.col("offset") - F.col("previous_offset") - 1).alias("missing"),
    )


def batch_of(offset: Column, first: Column, width: int) -> Column:
    """Rate-capped batch number of an offset: batch n holds [first + n*width, first + (n+1)*width)."""
    return F.floor((offset - first) / F.lit(width)).cast("bigint")


def with_batch_ids(positions: DataFrame, width: int) -> DataFrame:
    """Tag each position with its catch-up batch of ``width`` offsets per partition."""
    firsts = positions.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_first"))
    tagged = positions.join(computed_once(firsts), PARTITION_KEY)
    return tagged.withColumn("batch_id", batch_of(F.col("offset"), F.col("_first"), width)).drop("_first")


def rate_capped_ranges(positions: DataFrame, width: int) -> DataFrame:
    """Every batch range of a catch-up read from the earliest offsets, with its record count.

    ``positions`` holds each present position once. Ranges of one partition
    tile [first, last + 1) without overlap; a range with no present offset
    still appears, with 0 records.
    """
    ext = partition_extents(positions, time_col=None)
    ranges = ext.select(
        *PARTITION_KEY, "first_offset", "next_offset",
        F.explode(
            F.sequence(
                F.lit(0).cast("bigint"),
                F.floor((F.col("next_offset") - F.col("first_offset") - 1) / F.lit(width)).cast("bigint"),
            )
        ).alias("batch_id"),
    )
    ranges = ranges.select(
        "batch_id", *PARTITION_KEY,
        (F.col("first_offset") + F.col("batch_id") * width).alias("from_offset"),
        F.least(F.col("first_offset") + (F.col("batch_id") + 1) * width, F.col("next_offset")).alias("until_offset"),
    )
    counts = (
        with_batch_ids(positions.select(*POSITION), width)
        .groupBy("batch_id", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    out = ranges.join(counts, ["batch_id", *PARTITION_KEY], "left")
    return out.select(
        "batch_id", *PARTITION_KEY, "from_offset", "until_offset",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def current_positions(commits: DataFrame) -> DataFrame:
    """Latest saved position per group and partition (ties: larger offset).

    A later rewind wins over an earlier, higher position.
    """
    latest = commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    )
    return latest.select(
        "group_id", *PARTITION_KEY,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def from_positions(records: DataFrame, starts: Mapping[tuple[str, int], int]) -> DataFrame:
    """Records at or after the start offset of their partition; all records of partitions without one.

    ``starts`` maps (topic, partition) to an offset. The condition consists of literals, so a
    file source skips what lies before it, and it works on streams too.
    """
    if not starts:
        return records
    def is_partition(topic: str, number: int) -> Column:
        return (F.col("topic") == topic) & (F.col("partition") == number)

    unknown = reduce(and_, [~is_partition(*key) for key in starts])
    unread = [is_partition(*key) & (F.col("offset") >= offset) for key, offset in starts.items()]
    return records.where(reduce(or_, unread, unknown))


def next_positions(positions: DataFrame, group_id: str) -> DataFrame:
    """Positions a group saves after processing ``positions``: last offset + 1 per partition."""
    return positions.groupBy(*PARTITION_KEY).agg(
        F.lit(group_id).alias("group_id"),
        (F.max("offset") + 1).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    ).select("group_id", *PARTITION_KEY, "committed_offset", "committed_at", "metadata")
