"""Sighting counts by vid, camera, organisation text and day.

Each function takes ``(spark, folder)`` and returns a DataFrame. All are
hash aggregations over sightings with a map-side partial aggregate, so a hot
camera or vid is pre-combined before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import payload as P
from sightline.functions import render as R
from sightline.operators import counts as C
from sightline.operators import messages as M
from sightline.operators import offsets as O
from sightline.plans.positions import append_positions, retry_positions, saved_commits, start_offsets
from sightline.sources import tables as T
from sightline import workspace

SHANGHAI = "Asia/Shanghai"

EXPORT_SCHEMA = (
    "topic STRING, `partition` INT, `offset` BIGINT, face_index INT, vid STRING, "
    "camera_id STRING, org_ids STRING, capture_time STRING, capture_date DATE"
)


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per vid, camera and UTC month-day: the flagship count."""
    recs = T.capture_records(spark, folder)
    return C.count_sightings(M.usable_sightings(recs, C.DAILY_KEY), C.DAILY_KEY)


def daily_counts_in_zone(spark: SparkSession, folder: str, zone: str) -> DataFrame:
    recs = T.capture_records(spark, folder)
    return C.count_sightings(M.usable_sightings(recs, C.DAILY_KEY, zone), C.DAILY_KEY)


def daily_counts_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship count with month-days taken in Asia/Shanghai."""
    return daily_counts_in_zone(spark, folder, SHANGHAI)


def capture_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per vid, camera, organisation text and raw capture time text."""
    recs = T.capture_records(spark, folder)
    return C.count_sightings(M.all_sightings(recs, C.RAW_TIME_KEY), C.RAW_TIME_KEY)


def org_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per vid, camera, organisation text and UTC month-day."""
    recs = T.capture_records(spark, folder)
    return C.count_sightings(M.usable_sightings(recs, C.ORG_DAILY_KEY), C.ORG_DAILY_KEY)


def count_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily counts rendered as result lines, also written as text files."""
    out = out_dir or workspace.new_run_dir(spark, "count_lines")
    counts = daily_counts(spark, folder)
    rows = workspace.materialize(
        counts.select("vid", "camera_id", "mmdd", R.count_line(counts).alias("line")), f"{out}/rows"
    )
    rows.select("line").write.mode("errorifexists").text(f"{out}/lines")
    return rows


def distinct_vids_per_camera_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct vids and sightings per camera and UTC month-day."""
    recs = T.capture_records(spark, folder)
    s = M.usable_sightings(recs, C.DAILY_KEY)
    return s.groupBy("camera_id", "mmdd").agg(
        F.countDistinct("vid").alias("distinct_vids"), F.count(F.lit(1)).alias("sightings")
    )


def approx_distinct_vids_per_camera_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vids per camera and month-day; exact sightings.

    A sketch starts with a few bytes and grows with its vids, and a task that meets many groups
    sorts them instead of holding all their sketches at once.
    """
    recs = T.capture_records(spark, folder)
    s = M.usable_sightings(recs, C.DAILY_KEY)
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of 2
    return s.groupBy("camera_id", "mmdd").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vid", registers)).alias("distinct_vids"),
        F.count(F.lit(1)).alias("sightings"),
    )


def hourly_camera_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and distinct vids per camera and UTC hour of capture."""
    recs = T.capture_records(spark, folder)
    s = M.usable_sightings(recs, ["vid", "camera_id", "capture_seconds"])
    s = s.select("vid", "camera_id", P.hour_start(F.col("capture_seconds")).alias("hour_start"))
    return s.groupBy("camera_id", "hour_start").agg(
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("vid").alias("distinct_vids")
    )


def captures_by_day(records: DataFrame) -> DataFrame:
    """One compact row per distinct ok record with a usable time: camera, UTC date, number of faces and all vids."""
    msgs = M.with_all_vids(M.ok_messages(records)).where(F.col("capture_seconds").isNotNull())
    msgs = msgs.withColumns(
        {
            "capture_date": P.utc_date(F.col("capture_seconds")),
            "faces": F.size(F.col("msg")["captureFaces"]),
        }
    )
    return M.distinct_positions(msgs, ["camera_id", "capture_date", "faces", "vids"])


def day_volume(captures: DataFrame) -> DataFrame:
    """Messages, faces, sightings and distinct vids per camera and date of ``captures_by_day`` rows."""
    rows = captures.select(
        "camera_id", "capture_date", "faces", F.posexplode_outer("vids").alias("_i", "vid")
    )
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    return rows.groupBy("camera_id", "capture_date").agg(
        F.count(F.when(first, 1)).alias("messages"),
        F.sum(F.when(first, F.col("faces"))).cast("bigint").alias("faces"),
        F.count("vid").alias("sightings"),
        F.countDistinct("vid").alias("distinct_vids"),
    )


def camera_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, faces, sightings and distinct vids per camera and UTC calendar day."""
    return day_volume(captures_by_day(T.capture_records(spark, folder)))


def top_vids_per_camera(spark: SparkSession, folder: str, k: int = 10, salts: int = 64) -> DataFrame:
    """The ``k`` most sighted vids of each camera (ties: vid ascending).

    Exact two-phase top-k: rank inside (camera, hash(vid) mod ``salts``)
    groups first, so one busy camera is ranked by many tasks, then rank the
    at most ``k * salts`` survivors per camera.
    """
    recs = T.capture_records(spark, folder)
    counts = C.count_sightings(M.all_sightings(recs, ["vid", "camera_id"]), ["camera_id", "vid"])
    order = [F.col("sightings").desc(), F.col("vid").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("vid"), F.lit(salts)))
    w1 = Window.partitionBy("camera_id", "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("camera_id").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select("camera_id", F.col("rank").cast("int"), "vid", "sightings")


def heavy_hitter_vids(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Vids with at least ``support`` of all sightings, with an estimate of their sightings.

    Each task keeps a sketch of frequent items with room for ``20 / support`` counters, however many vids there
    are; only the sketches are merged. Estimates are never too low, and too high by at most about a tenth
    of ``support`` of all sightings.
    """
    sightings = M.all_sightings(T.capture_records(spark, folder), ["vid"])
    # Fewer than 2 / support vids can reach the bound.
    sketch = F.expr(f"approx_top_k(vid, {int(2 / support)}, {int(20 / support)})")
    found = sightings.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return found.select("total", F.inline("top").alias("vid", "sightings_estimate")).where(
        F.col("sightings_estimate") >= F.lit(support) * F.col("total")
    ).select("vid", "sightings_estimate")


def retry_free_daily_counts(spark: SparkSession, folder: str, block: int = O.DEFAULT_BLOCK) -> DataFrame:
    """Flagship counts leaving out records that repeat the previous record of their partition.

    The records are parsed and reduced to compact rows first; only those
    rows, not the raw payloads, meet the retried positions in the anti-join.
    """
    recs = T.capture_records(spark, folder)
    retries = retry_positions(recs, block).select(*T.POSITION)
    msgs = M.with_all_vids(M.ok_messages(recs)).where(F.col("capture_seconds").isNotNull())
    compact = msgs.select(*T.POSITION, "camera_id", "mmdd", "vids").join(retries, T.POSITION, "left_anti")
    kept = compact.distinct()
    return C.count_sightings(M.explode_vids(kept, ["camera_id", "mmdd"]), C.DAILY_KEY)


def per_batch_counts(spark: SparkSession, folder: str, width: int, key: list[str], usable_only: bool) -> DataFrame:
    """Counts within each catch-up batch of ``width`` offsets per partition."""
    recs = T.capture_records(spark, folder)
    firsts = recs.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    tagged = recs.join(O.computed_once(firsts), ["topic", "partition"]).withColumn(
        "batch_id", O.batch_of(F.col("offset"), F.col("_first"), width)
    )
    fields = [k for k in key if k != "vid"]
    msgs = M.with_all_vids(M.ok_messages(tagged, [*M.ENVELOPE, "batch_id"]))
    if usable_only:
        msgs = msgs.where(F.col("capture_seconds").isNotNull())
    compact = M.distinct_positions(msgs, ["batch_id", *fields, "vids"])
    s = M.explode_vids(compact, ["batch_id", *fields])
    return C.count_sightings(s, ["batch_id", *key])


def per_batch_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts within each catch-up batch of 5000 offsets per partition."""
    return per_batch_counts(spark, folder, 5000, C.DAILY_KEY, usable_only=True)


def per_batch_raw_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-time counts within each catch-up batch of 500 offsets per partition."""
    return per_batch_counts(spark, folder, 500, C.RAW_TIME_KEY, usable_only=False)


def archive_backfill_daily_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flagship counts over the text archive plus the live topic, each position once.

    Where both hold a position, the live record is used. Both sides are
    parsed and reduced to compact rows first, so only those rows (not the
    payloads) meet the live positions in the anti-join. The backfilled counts
    are written as a table and returned from it.
    """
    recs = T.capture_records(spark, folder)
    arch = T.capture_archive(spark, folder)
    live_positions = recs.select(*T.POSITION).distinct()

    def compact(classified: DataFrame) -> DataFrame:
        msgs = M.with_all_vids(M.with_fields(classified.where(F.col("status") == P.OK)))
        msgs = msgs.where(F.col("capture_seconds").isNotNull())
        return M.distinct_positions(msgs, ["camera_id", "mmdd", "vids"])

    arch_only = compact(M.classify_texts(arch)).join(live_positions, T.POSITION, "left_anti")
    both = compact(M.classify_records(recs)).unionByName(arch_only)
    counts = C.count_sightings(M.explode_vids(both, ["camera_id", "mmdd"]), C.DAILY_KEY)
    out = out_dir or workspace.new_run_dir(spark, "archive_backfill_daily_counts")
    return workspace.materialize(counts, out)


def sightings_by_day_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write usable-time sightings to a folder partitioned by UTC capture date.

    Rewriting replaces the partitions of the dates written (dynamic partition
    overwrite) instead of adding to them. Returns the written rows.
    """
    recs = T.capture_records(spark, folder)
    msgs = M.with_face_vids(M.ok_messages(recs)).where(F.col("capture_seconds").isNotNull())
    msgs = msgs.withColumn("capture_date", P.utc_date(F.col("capture_seconds")))
    compact = M.distinct_positions(msgs, ["camera_id", "org_ids", "capture_time", "capture_date", "face_vids"])
    faces = compact.select(
        *T.POSITION, "camera_id", "org_ids", "capture_time", "capture_date",
        F.posexplode("face_vids").alias("face_index", "vids"),
    )
    rows = faces.select(
        *T.POSITION, F.col("face_index").cast("int").alias("face_index"),
        F.explode("vids").alias("vid"), "camera_id", "org_ids", "capture_time", "capture_date",
    )
    out = out_dir or workspace.new_run_dir(spark, "sightings_by_day_export")
    # REBALANCE lets adaptive execution gather each date's rows into few
    # tasks (few files per date) and split a date that holds a large share.
    (
        rows.hint("rebalance", "capture_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture_date")
        .parquet(out)
    )
    written = spark.read.schema(EXPORT_SCHEMA).parquet(out)
    return written.select(
        *T.POSITION, "face_index", "vid", "camera_id", "org_ids", "capture_time", "capture_date"
    )


def count_unread(records: DataFrame, commits: DataFrame, group_id: str, out: str, positions: str, fail_on_data_loss: bool = True) -> DataFrame:
    """Daily counts over the records that ``group_id`` has not read yet; then save its new positions.

    ``commits`` holds all positions saved so far, those of earlier runs in the log at ``positions`` included.
    The counts are written to ``out`` first and the new positions (last offset read + 1) only after that,
    so a crash in between repeats the work instead of skipping it.
    """
    unread = O.from_positions(records, start_offsets(records, commits, group_id, fail_on_data_loss))
    counts = workspace.materialize(C.count_sightings(M.usable_sightings(unread, C.DAILY_KEY), C.DAILY_KEY), out)
    append_positions(positions, O.next_positions(unread.select(*T.POSITION), group_id))
    return counts


def resume_daily_counts(
    spark: SparkSession, folder: str, group_id: str = "capture-daycount-b", out_dir: str | None = None,
    positions: str | None = None, fail_on_data_loss: bool = True,
) -> DataFrame:
    """Daily counts over what a group has not processed yet, from its saved positions.

    Runs that share the log at ``positions`` each go on where the one before stopped. Without
    it, the new positions are saved with this run's output and do not carry over. Saved positions
    that are no longer retained fail the job unless it is told to go on.
    """
    out = out_dir or workspace.new_run_dir(spark, "resume_daily_counts")
    commits = saved_commits(spark, folder, positions)
    log_path = positions or f"{out}/positions"
    return count_unread(T.capture_records(spark, folder), commits, group_id, f"{out}/counts", log_path, fail_on_data_loss)


def resume_past_data_loss(spark: SparkSession, folder: str) -> DataFrame:
    """``resume_daily_counts`` for the default group, told to go on past lost records."""
    return resume_daily_counts(spark, folder, fail_on_data_loss=False)


def org_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation text and UTC calendar day: messages, sightings, cameras, distinct vids.

    Distinct ok records with a usable time; the organisation text is opaque
    (a comma list or JSON array is one value). One aggregation: each message
    is one row per vid, and message-level figures come from its first row.
    """
    recs = T.capture_records(spark, folder)
    msgs = M.with_all_vids(M.ok_messages(recs)).where(F.col("capture_seconds").isNotNull())
    msgs = msgs.withColumn("capture_date", P.utc_date(F.col("capture_seconds")))
    compact = M.distinct_positions(msgs, ["org_ids", "camera_id", "capture_date", "vids"])
    rows = compact.select(
        "org_ids", "camera_id", "capture_date", F.posexplode_outer("vids").alias("_i", "vid")
    )
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    return rows.groupBy("org_ids", "capture_date").agg(
        F.count(F.when(first, 1)).alias("messages"),
        F.count("vid").alias("sightings"),
        F.countDistinct("camera_id").alias("cameras"),
        F.countDistinct("vid").alias("distinct_vids"),
    )
