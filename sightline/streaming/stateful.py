"""Streams that keep state across micro-batches.

* Running totals per vid: streaming aggregates keep, per vid, its sighting
  count and the set of cameras that saw it (bounded by the number of
  cameras), and emit the updated totals of each batch's vids.
* First sighting per vid: a streaming ``min`` over (capture_ts, camera_id)
  in update mode; the state store holds one small row per vid and a row is
  emitted only when a vid is new or seen earlier than before.
* Event-time windows: hourly sightings per camera with a watermark, so a
  window is final (and its state dropped) once the watermark passes it.
  Captures from clocks that run ahead go to a table of their own and are
  added when the windows are read.

The source must yield each topic position once (the Kafka source does); the
state lives in the checkpoint, so a restart continues without losing or
doubling counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.operators import messages as M

TOTALS_SCHEMA = "vid STRING, sightings BIGINT, cameras BIGINT"
WINDOW_SCHEMA = "camera_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, sightings BIGINT"
AHEAD_SCHEMA = "vid STRING, camera_id STRING, capture_ts TIMESTAMP, timestamp TIMESTAMP"


def running_vid_totals(records: DataFrame) -> DataFrame:
    """Streaming DataFrame of each vid's updated totals after every batch, for update mode."""
    s = M.all_sightings(records, ["vid", "camera_id"], dedupe=False)
    return s.groupBy("vid").agg(
        F.count(F.lit(1)).alias("sightings"), F.size(F.collect_set("camera_id")).cast("long").alias("cameras")
    )


def first_sightings(records: DataFrame) -> DataFrame:
    """Streaming DataFrame: per vid, the earliest capture instant and the camera of it."""
    s = M.usable_sightings(records, ["vid", "camera_id", "capture_ts"], dedupe=False)
    first = s.groupBy("vid").agg(F.min(F.struct("capture_ts", "camera_id")).alias("_f"))
    return first.select("vid", F.col("_f.capture_ts").alias("first_seen"), F.col("_f.camera_id").alias("camera_id"))


def _timed_sightings(records: DataFrame, max_clock_ahead_seconds: int) -> DataFrame:
    """Usable sightings, with ``ahead``: stamped too long after their record reached the topic."""
    s = M.usable_sightings(
        records, ["vid", "camera_id", "capture_ts", "capture_seconds", "timestamp"], dedupe=False
    )
    ahead = F.col("capture_seconds") > F.unix_seconds("timestamp") + F.lit(max_clock_ahead_seconds)
    return s.withColumn("ahead", F.coalesce(ahead, F.lit(True)))


def windowed_camera_counts(
    records: DataFrame, window: str = "1 hour", watermark: str = "1 hour", max_clock_ahead_seconds: int = 600
) -> DataFrame:
    """Streaming DataFrame of final hourly sightings per camera (late captures dropped).

    A camera whose clock runs ahead would drag the watermark into the future
    and make every other camera's captures late, so captures stamped more
    than ``max_clock_ahead_seconds`` after their record reached the topic do
    not pass here. ``clock_ahead_sightings`` yields exactly those, and
    ``all_window_counts`` adds them to their windows.
    """
    s = _timed_sightings(records, max_clock_ahead_seconds).where(~F.col("ahead"))
    w = s.withWatermark("capture_ts", watermark).groupBy(
        F.window("capture_ts", window), "camera_id"
    ).agg(F.count(F.lit(1)).alias("sightings"))
    return w.select(
        "camera_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "sightings",
    )


def clock_ahead_sightings(records: DataFrame, max_clock_ahead_seconds: int = 600) -> DataFrame:
    """Streaming DataFrame of the sightings that ``windowed_camera_counts`` leaves out for their clock."""
    s = _timed_sightings(records, max_clock_ahead_seconds).where("ahead")
    return s.select("vid", "camera_id", "capture_ts", "timestamp")


def all_window_counts(spark: SparkSession, windows: str, ahead: str, window: str = "1 hour") -> DataFrame:
    """Sightings per camera and window from both tables written by ``append_rows``.

    Clock-ahead sightings count at once, also in windows that are still open for the others.
    """
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(windows)
    early = spark.read.schema(AHEAD_SCHEMA).parquet(ahead).select(
        "camera_id", F.window("capture_ts", window).alias("w"), F.lit(1).cast("bigint").alias("sightings")
    ).select("camera_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sightings")
    return closed.unionByName(early).groupBy("camera_id", "window_start", "window_end").agg(
        F.sum("sightings").alias("sightings")
    )


def append_updates(updates: DataFrame, output: str, checkpoint: str, trigger: dict[str, object]) -> StreamingQuery:
    """Write every batch's emitted rows under ``output/batch_id=N`` (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def latest_per_key(spark: SparkSession, output: str, schema: str, key: str) -> DataFrame:
    """The last emitted row of every key across all batches: the final state."""
    rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(output)
    latest = rows.groupBy(key).agg(F.max(F.struct("batch_id", *[c for c in rows.columns if c not in (key, "batch_id")])).alias("_r"))
    cols = [c for c in rows.columns if c not in (key, "batch_id")]
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def append_rows(rows: DataFrame, output: str, checkpoint: str, trigger: dict[str, object]) -> StreamingQuery:
    """Write closed windows or single sightings to a Parquet table (append mode: each row once)."""
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
