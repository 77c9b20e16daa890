"""Readers for the tables a capture deployment keeps.

``folder`` is the directory that holds one Parquet dataset per table, named
``<table>.parquet``. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)
ARCHIVE_SCHEMA = (
    "topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, payload STRING"
)
COMMITS_SCHEMA = (
    "group_id STRING, topic STRING, `partition` INT, committed_offset BIGINT, "
    "committed_at TIMESTAMP, metadata STRING"
)

POSITION = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def capture_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as landed: key, value bytes and their position."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(table_path(folder, "capture_records"))


def capture_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Older records kept as text envelopes."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(folder, "capture_archive"))


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Log of positions saved by consumer groups."""
    return spark.read.schema(COMMITS_SCHEMA).parquet(table_path(folder, "offset_commits"))
