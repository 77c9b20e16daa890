"""A keyed table of running daily counts, merged batch by batch.

The table is merge-on-read: each micro-batch writes its per-key counts as a
delta under ``deltas/batch_id=N`` (a replayed batch replaces its own delta,
so a batch id is applied at most once), and reading the table folds the
latest compacted base and the newer deltas by key. Every ``compact_every``
batches the deltas are folded into a new base version, which keeps reads
bounded; a base is used only after its version is appended to a small
commit log. Upserts therefore never rewrite the whole table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import workspace
from sightline.operators import counts as C
from sightline.operators import messages as M

KEY = C.DAILY_KEY
TABLE_SCHEMA = "vid STRING, camera_id STRING, mmdd STRING, sightings BIGINT, last_batch_id BIGINT"
DELTA_SCHEMA = "vid STRING, camera_id STRING, mmdd STRING, sightings BIGINT, batch_id BIGINT"


class DailyCountsTable:
    def __init__(self, root: str, compact_every: int = 20):
        self.root = root
        self.compact_every = compact_every

    def _base_versions(self, spark: SparkSession) -> list[int]:
        """Compacted versions, from the commit log written after each base."""
        if not workspace.path_exists(spark, f"{self.root}/base_log"):
            return []
        log = spark.read.schema("upto BIGINT").parquet(f"{self.root}/base_log")
        return sorted({r["upto"] for r in log.collect()})  # one row per compaction

    def _deltas(self, spark: SparkSession) -> DataFrame | None:
        if not workspace.path_exists(spark, f"{self.root}/deltas"):
            return None
        return spark.read.schema(DELTA_SCHEMA).parquet(f"{self.root}/deltas")

    def merge_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert one batch's counts (columns vid, camera_id, mmdd, sightings)."""
        counts.write.mode("overwrite").parquet(f"{self.root}/deltas/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(counts.sparkSession, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold everything up to batch ``upto`` into a new base version."""
        folded = self._fold(spark, upto)
        folded.write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")
        # The base counts only once its version is logged, after it is complete.
        spark.createDataFrame([(upto,)], "upto BIGINT").write.mode("append").parquet(f"{self.root}/base_log")

    def _fold(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        versions = [v for v in self._base_versions(spark) if upto is None or v < upto]
        parts = []
        base_upto = -1
        if versions:
            base_upto = versions[-1]
            parts.append(spark.read.schema(TABLE_SCHEMA).parquet(f"{self.root}/base/upto={base_upto}"))
        deltas = self._deltas(spark)
        if deltas is not None:
            d = deltas.where(F.col("batch_id") > base_upto)
            if upto is not None:
                d = d.where(F.col("batch_id") <= upto)
            parts.append(d.withColumnRenamed("batch_id", "last_batch_id"))
        if not parts:
            return spark.createDataFrame([], TABLE_SCHEMA)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.groupBy(*KEY).agg(
            F.sum("sightings").cast("bigint").alias("sightings"),
            F.max("last_batch_id").alias("last_batch_id"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._fold(spark)


def upsert_job(table: DailyCountsTable):
    """foreachBatch function: count the batch's usable sightings and merge them."""

    def process(batch: DataFrame, batch_id: int) -> None:
        s = M.usable_sightings(batch, KEY)
        table.merge_batch(C.count_sightings(s, KEY), batch_id)

    return process


def start_upsert(records: DataFrame, table: DailyCountsTable, checkpoint: str, trigger: dict[str, object]) -> StreamingQuery:
    return (
        records.writeStream.foreachBatch(upsert_job(table))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
