"""The live counting job of a consumer group: result lines per rate-capped batch, positions saved last.

Each micro-batch is cut into slices of at most ``rate_cap`` offsets in every partition, so the cap holds for
each partition whatever the source hands over at once. Counts restart in every slice. A micro-batch writes

1. its counts under ``counts/micro_batch=N``, with the number of the slice as ``batch_id``;
2. their result lines as text under ``lines/micro_batch=N``;
3. the group's new positions under ``positions/micro_batch=N``.

A replayed micro-batch replaces all three. Positions are saved last, so what they cover is written.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import workspace
from sightline.functions import render as R
from sightline.operators import counts as C
from sightline.operators import messages as M
from sightline.operators import offsets as O
from sightline.plans.positions import start_offsets
from sightline.sources import tables as T
from sightline.sources import topic

# Slices of one micro-batch that can be numbered apart.
SLICES = 1 << 20
COUNTS_SCHEMA = (
    "batch_id BIGINT, vid STRING, camera_id STRING, org_ids STRING, capture_time STRING, sightings BIGINT, line STRING"
)


@dataclass
class LiveCountJob:
    """Counts by vid, camera, organisation text and raw capture time for ``group_id``."""

    output: str
    group_id: str
    rate_cap: int = 500

    def process(self, batch: DataFrame, micro_batch: int) -> None:
        records = batch.select("value", *T.POSITION, "timestamp").persist()
        try:
            first = records.groupBy(*O.PARTITION_KEY).agg(F.min("offset").alias("_first"))
            slice_id = F.lit(micro_batch * SLICES) + O.batch_of(F.col("offset"), F.col("_first"), self.rate_cap)
            sliced = records.join(O.computed_once(first), O.PARTITION_KEY).withColumn("batch_id", slice_id)
            fields = ["batch_id", *(k for k in C.RAW_TIME_KEY if k != "vid")]
            messages = M.with_all_vids(M.ok_messages(sliced, [*M.ENVELOPE, "batch_id"]))
            sightings = M.explode_vids(M.distinct_positions(messages, [*fields, "vids"]), fields)
            counts = C.count_sightings(sightings, ["batch_id", *C.RAW_TIME_KEY])
            counts = counts.withColumn("line", R.count_line(counts, C.RAW_TIME_KEY))
            path = f"{self.output}/counts/micro_batch={micro_batch}"
            counts.write.mode("overwrite").parquet(path)
            written = batch.sparkSession.read.schema(COUNTS_SCHEMA).parquet(path)
            written.select("line").write.mode("overwrite").text(f"{self.output}/lines/micro_batch={micro_batch}")
            O.next_positions(records.select(*T.POSITION), self.group_id).write.mode("overwrite").parquet(
                f"{self.output}/positions/micro_batch={micro_batch}"
            )
        finally:
            records.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict[str, object] | None = None) -> StreamingQuery:
        """Start on a stream of topic records; ``output`` and ``checkpoint`` belong together.

        A new checkpoint numbers its batches from 0 again and would overwrite earlier lines. It is
        refused for an output that has any; take a new output, and pass the old positions on.
        """
        spark = records.sparkSession
        if workspace.path_exists(spark, f"{self.output}/counts") and not workspace.path_exists(spark, f"{checkpoint}/offsets"):
            raise ValueError(f"{self.output} holds the output of another checkpoint than {checkpoint}")
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """All counts with their lines; ``batch_id`` is the rate-capped slice."""
        return spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.output}/counts").select(
            *[c.split()[0] for c in COUNTS_SCHEMA.split(", ")]
        )


def read_positions(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Positions saved in ``paths``: commit tables and ``positions`` folders of live jobs; missing ones are empty."""
    found = spark.createDataFrame([], T.COMMITS_SCHEMA)
    for path in paths:
        if workspace.path_exists(spark, path):
            found = found.unionByName(spark.read.schema(T.COMMITS_SCHEMA).parquet(path))
    return found.distinct()


def start_on_landed_files(
    spark: SparkSession, job: LiveCountJob, landed: str, commits: DataFrame, checkpoint: str,
    fail_on_data_loss: bool = True, trigger: dict[str, object] | None = None, files_per_trigger: int = 100,
) -> StreamingQuery:
    """Count the record files in ``landed`` live, from the group's saved positions in ``commits``.

    Only a new checkpoint looks at them; a restart goes on at the first unread file.
    """
    stream = topic.landed_stream(spark, landed, files_per_trigger)
    if not workspace.path_exists(spark, f"{checkpoint}/offsets"):
        retained = spark.read.schema(T.RECORDS_SCHEMA).parquet(landed)
        starts = start_offsets(retained, commits, job.group_id, fail_on_data_loss)
        stored = spark.createDataFrame([(t, p, o) for (t, p), o in starts.items()], "topic STRING, `partition` INT, `offset` BIGINT")
        stored.write.mode("overwrite").parquet(f"{job.output}/starts")
    starts = {(r["topic"], r["partition"]): r["offset"] for r in spark.read.parquet(f"{job.output}/starts").collect()}
    return job.start(O.from_positions(stream, starts), checkpoint, trigger)


def start_on_kafka(
    spark: SparkSession, job: LiveCountJob, servers: str, name: str, partitions: int, commits: DataFrame, checkpoint: str,
    fail_on_data_loss: bool = True, trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Count a live topic from the group's saved positions (needs the Kafka connector on the classpath)."""
    starting = topic.starting_offsets_for_group(O.current_positions(commits), job.group_id, name, range(partitions))
    options = topic.kafka_options(servers, name, starting, job.rate_cap * partitions, fail_on_data_loss)
    return job.start(topic.kafka_stream(spark, options), checkpoint, trigger)
