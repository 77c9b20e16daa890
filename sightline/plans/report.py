"""The published camera-day report, kept up to date as records land.

The report lives in a folder with two tables, both partitioned by capture date: ``captures`` holds one
compact row per counted record, ``report`` the volume of each camera and day. A refresh parses only the new
records and counts only the dates that they touch anew, however late the captures arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.plans import counts
from sightline.sources import tables as T

CAMERA_DAY = ["camera_id", "capture_date"]
FIGURES = ["messages", "faces", "sightings", "distinct_vids"]
CAPTURES_SCHEMA = (
    "topic STRING, `partition` INT, `offset` BIGINT, camera_id STRING, faces INT, vids ARRAY<STRING>, capture_date DATE"
)
REPORT_SCHEMA = (
    "camera_id STRING, messages BIGINT, faces BIGINT, sightings BIGINT, distinct_vids BIGINT, capture_date DATE"
)
SINCE = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


class DayReport:
    def __init__(self, root: str):
        self.root = root

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return spark.read.schema(schema).parquet(path) if workspace.path_exists(spark, path) else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole report, one row per camera and day."""
        return self._table(spark, "report", REPORT_SCHEMA).select(*CAMERA_DAY, *FIGURES)

    def refresh(self, new_records: DataFrame) -> DataFrame:
        """Take ``new_records`` into the report; returns each touched camera day with its old and new figures.

        Dates without a new record are left as they are on disk. Records that were taken in before, also by a refresh
        that broke off, count once: repeating a refresh changes nothing.
        """
        spark = new_records.sparkSession
        run = workspace.new_run_dir(spark, "day_report")
        captures = workspace.materialize(counts.captures_by_day(new_records), f"{run}/captures")
        captures.hint("rebalance", "capture_date").write.mode("append").partitionBy("capture_date").parquet(f"{self.root}/captures")
        touched = workspace.materialize(captures.select(*CAMERA_DAY).distinct(), f"{run}/touched")
        # Usable times lie in years 1 to 9999, so there are at most 3.7 million dates to broadcast. With them
        # Spark reads only the folders of the touched dates.
        dates = touched.select("capture_date").distinct()
        known = self._table(spark, "captures", CAPTURES_SCHEMA).join(F.broadcast(dates), "capture_date", "left_semi")
        fresh = counts.day_volume(known.join(touched, CAMERA_DAY, "left_semi").distinct())
        before = self.read(spark).join(F.broadcast(dates), "capture_date", "left_semi")
        old = [F.coalesce(before[f], F.lit(0)).alias(f"old_{f}") for f in FIGURES]
        changes = workspace.materialize(
            fresh.join(before, CAMERA_DAY, "left").select(*CAMERA_DAY, *[fresh[f] for f in FIGURES], *old), f"{run}/changes"
        )
        untouched = before.join(touched, CAMERA_DAY, "left_anti")
        pages = workspace.materialize(untouched.unionByName(changes.select(*CAMERA_DAY, *FIGURES)), f"{run}/pages")
        (
            pages.hint("rebalance", "capture_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("capture_date").parquet(f"{self.root}/report")
        )
        return changes


def published_day_refresh(
    spark: SparkSession, folder: str, since: dt.datetime = SINCE, report_dir: str | None = None
) -> DataFrame:
    """Publish the report of all records before ``since``, then refresh it with the later ones.

    Returns the camera days that the later records touch, with their figures before and after.
    """
    report = DayReport(report_dir or workspace.new_run_dir(spark, "published_day_refresh"))
    records = T.capture_records(spark, folder)
    report.refresh(records.where(F.col("timestamp") < F.lit(since)))
    changes = report.refresh(records.where(F.col("timestamp") >= F.lit(since)))
    shown = [c for f in ("messages", "sightings", "distinct_vids") for c in (f"old_{f}", f)]
    return changes.select(*CAMERA_DAY, *shown)
