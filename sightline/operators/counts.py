"""Sighting counts: hash aggregations with a partial (map-side) and a final phase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_KEY = ["vid", "camera_id", "mmdd"]
RAW_TIME_KEY = ["vid", "camera_id", "org_ids", "capture_time"]
ORG_DAILY_KEY = ["vid", "camera_id", "org_ids", "mmdd"]


def count_sightings(sightings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Occurrences per key (not distinct values), as ``sightings`` BIGINT."""
    return sightings.groupBy(*key).agg(F.count(F.lit(1)).alias("sightings"))
