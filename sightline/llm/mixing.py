"""Mix sources to target weights along a curriculum that changes over training.

Training time runs from 0 to 1. A source's weight at time t is its mean weight
times ``1 + ramp * (2t - 1)``: a source with a positive ramp is seen more towards
the end, one with a negative ramp more at the start. The integral of the schedule
is the source's cumulative token demand

    demand(t) = target * (t + ramp * (t * t - t))

A source's documents, repeated as often as its target asks, lie one after the
other on its own axis of tokens. Inverting the demand at a document's middle
token gives the time at which training needs it, and sorting all documents by
that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm import ordering
from sightline.llm.words import word_count

WEIGHTS = (1.0, 2.0, 3.0)
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes(source, source_size)``, one row per source -> the same with ``target`` and ``ramp``.

    Sources in code point order, null last, take ``weights`` and ``ramps`` in turn.
    The targets share the sum of all sizes by weight. None exceeds ``max_repeats``
    times its source; what is over goes to the others by weight. With sources
    ordered by size per weight, the full ones are a prefix: a source is full when
    the share left to it and all later ones still exceeds its limit.
    """
    ordered = sizes.select(
        "*", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("_rank")
    )
    pick = lambda values: F.element_at(
        F.array(*[F.lit(float(v)) for v in values]), (F.col("_rank") % len(values) + 1).cast("int")
    )
    limit = F.col("source_size") * F.lit(float(max_repeats))
    weighed = ordered.select("*", pick(weights).alias("_weight"), pick(ramps).alias("ramp"), limit.alias("_limit"))
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    level = weighed.select("*", (left / F.sum("_weight").over(later)).alias("_level"))
    # The level at the first source that isn't full holds for all later ones.
    full = F.col("_level") * F.col("_weight") >= F.col("_limit")
    shared = F.min(F.when(~full, F.struct(F.col("_limit") / F.col("_weight"), "_rank", "_level"))).over(everything)
    return level.select(
        "source",
        "source_size",
        F.when(full, F.col("_limit")).otherwise(shared["_level"] * F.col("_weight")).alias("target"),
        "ramp",
    )


def training_time(done: Column, ramp: Column) -> Column:
    """The time t at which ``t + ramp * (t * t - t)`` reaches ``done``; both in 0 to 1, ``ramp`` in -1 to 1."""
    rest = 1 - ramp
    # The form of the quadratic formula that also holds for ramp = 0.
    return F.coalesce(F.try_divide(2 * done, rest + F.sqrt(rest * rest + 4 * ramp * done)), F.lit(0.0))


def _named(source: Column) -> Column:
    """A source as text that is never null: null becomes '', any other gets a leading '='."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def plan_mix(rows: DataFrame, size: Column, order_by: list[str], source_col: str = "source") -> DataFrame:
    """Add to each row what the mix does with it.

    ``size`` tokens in the row, ``source_size`` in its source, the source's ``target``;
    ``passes`` times the row is taken, ``taken`` tokens in all; ``before`` tokens of its source come earlier; ``first_time`` is
    when training first needs it, null if never.

    A source whose target is q times its size is passed over ``floor(q)`` times in
    full, then once more up to the target. The row that crosses the target is taken or left as a
    whole, whichever comes nearer; on a tie it is taken.
    """
    rows = rows.withColumn("_source", _named(F.col(source_col))).withColumn("size", size)
    sizes = rows.groupBy(F.col(source_col).alias("source"), "_source").agg(F.sum("size").alias("source_size"))
    placed = ordering.with_running_total(
        rows, order_by, F.col("size"), "before", source_targets(sizes).withColumn("_source", _named(F.col("source"))).drop("source"), "_source"
    )
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    left = F.col("target") - whole * F.col("source_size") - F.col("before")
    once_more = (F.col("size") > 0) & (left * 2 >= F.col("size"))
    return (
        placed.withColumn("passes", whole + once_more.cast("long"))
        .withColumn("taken", F.col("passes") * F.col("size"))
        .withColumn("first_time", F.when(F.col("taken") > 0, _time_of_pass(F.lit(1))))
        .drop("_source")
    )


def _time_of_pass(number: Column) -> Column:
    """When pass ``number`` reaches the row's middle token."""
    middle = (number - 1) * F.col("source_size") + F.col("before") + F.col("size") / 2
    return training_time(F.least(F.lit(1.0), F.try_divide(middle, F.col("target"))), F.col("ramp"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The training mix: rows of ``docs`` in training order, repeated or left out as the targets ask.

    Returns the columns of ``docs``. A document taken twice is there twice, always with
    its whole text. Documents without words have no weight and are left out. Null sources are one source.
    Repeated rows are mixed one by one. An empty table gives an empty mix.
    """
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"), F.col(source_col).alias("_from")
    )
    planned = plan_mix(rows, word_count(F.col(f"_row.`{text_col}`")), ["_id", "_text"], "_from").where("taken > 0")
    passes = planned.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes"))))
    ordered = passes.select("_row", _time_of_pass(F.col("_pass")).alias("_time"), "_id", "_text").orderBy("_time", "_id", "_text")
    return ordered.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, in the order in which training first needs them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(docs, F.col("size"), ["doc_id"]).orderBy(F.col("first_time").asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "first_time"
    )
