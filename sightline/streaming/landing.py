"""Land the capture topic into an envelope table partitioned by record date.

Each micro-batch decodes its records to text envelopes, keeps one row per
position, and writes them under ``record_date=D/batch_id=N``. A replayed
batch overwrites exactly its own folders (dynamic partition overwrite), and
positions already landed by an earlier batch are left out, so the table
holds every position once however often the job restarts. The positions
read are saved after the batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import workspace
from sightline.functions import payload as P
from sightline.sources.tables import POSITION

LANDED_SCHEMA = (
    "topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, payload STRING, "
    "record_date DATE, batch_id BIGINT"
)
POSITIONS_SCHEMA = "topic STRING, `partition` INT, next_offset BIGINT, batch_id BIGINT"


def envelopes(records: DataFrame) -> DataFrame:
    """Records as text envelopes with their UTC record date."""
    return records.select(
        *POSITION, "timestamp",
        P.decoded_text(F.col("value")).alias("payload"),
        P.utc_date(F.unix_seconds(F.col("timestamp"))).alias("record_date"),
    )


class LandingJob:
    def __init__(self, output: str):
        self.output = output
        self.table = f"{output}/table"
        self.positions = f"{output}/positions"

    def _landed(self, spark: SparkSession) -> DataFrame | None:
        if not workspace.path_exists(spark, self.table):  # nothing landed yet
            return None
        return spark.read.schema(LANDED_SCHEMA).parquet(self.table)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        env = envelopes(batch).distinct().persist()
        try:
            bounds = env.groupBy("topic", "partition").agg(
                F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
            )
            landed = self._landed(spark)
            fresh = env
            if landed is not None:
                # Only positions inside this batch's offset ranges can clash;
                # the range filter prunes row groups of the landed table.
                earlier = (
                    landed.where(F.col("batch_id") != batch_id)
                    .join(F.broadcast(bounds), ["topic", "partition"])
                    .where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
                    .select(*POSITION)
                )
                fresh = env.join(earlier, POSITION, "left_anti")
            (
                fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .hint("rebalance", "record_date")  # few files per day
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("record_date", "batch_id")
                .parquet(self.table)
            )
            saved = bounds.select(
                "topic", "partition", (F.col("_hi") + 1).alias("next_offset"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            saved.drop("batch_id").write.mode("overwrite").parquet(f"{self.positions}/batch_id={batch_id}")
        finally:
            env.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict[str, object]) -> StreamingQuery:
        return (
            records.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        t = spark.read.schema(LANDED_SCHEMA).parquet(self.table)
        return t.select(*POSITION, "timestamp", "payload", "record_date")
