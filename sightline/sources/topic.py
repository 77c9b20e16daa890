"""Streaming sources for the capture topic.

Live: Spark's Kafka source, starting at saved positions (or the earliest
record of partitions without one) with a per-partition rate cap. Landed:
record files in a folder, read as a file stream, each file one record set.
Both yield the record shape of the Kafka source.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.tables import RECORDS_SCHEMA

EARLIEST = -2  # Kafka's code for "earliest" in a startingOffsets document


def starting_offsets(topic: str, partitions: Iterable[int], saved: Mapping[int, int]) -> str:
    """startingOffsets JSON naming every partition: its saved offset, else earliest."""
    return json.dumps({topic: {str(p): int(saved.get(p, EARLIEST)) for p in sorted(partitions)}})


def starting_offsets_for_group(
    positions: DataFrame, group_id: str, topic: str, partitions: Iterable[int]
) -> str:
    """startingOffsets for a restarted group: its current positions, earliest elsewhere.

    ``positions`` holds one current position per (group_id, topic, partition)
    (see ``operators.offsets.current_positions``); at most one row per
    partition of the topic reaches the driver.
    """
    rows = (
        positions.where((positions["group_id"] == group_id) & (positions["topic"] == topic))
        .select("partition", "committed_offset")
        .collect()
    )
    return starting_offsets(topic, partitions, {r["partition"]: r["committed_offset"] for r in rows})


def max_offsets_per_trigger(records_per_second: int, interval_seconds: float, partitions: int) -> int:
    """Spark caps a trigger by total offsets; a per-partition rate times the partition count."""
    return int(records_per_second * interval_seconds) * partitions


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets: int | None = None,
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """The live topic as a stream of records (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def landed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1, more_columns: str = "") -> DataFrame:
    """Landed record files as a stream; ``files_per_trigger`` files form one micro-batch.

    ``more_columns`` declares further columns of the files, as in a schema.
    """
    return (
        spark.readStream.schema(", ".join(filter(None, [RECORDS_SCHEMA, more_columns])))
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .parquet(path)
    )
