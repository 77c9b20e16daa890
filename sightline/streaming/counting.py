"""Per-micro-batch counting jobs over the capture topic.

Counts restart at zero in every micro-batch, so they are computed inside
``foreachBatch`` rather than as a streaming aggregation (which would keep
running totals in unbounded state). Each batch writes, in this order:

1. its counts under ``counts/batch_id=N``;
2. its diagnostics (quarantined records, faces without vids, faces per
   message) under ``<name>/batch_id=N``;
3. the offset range it read in every partition under ``offsets/batch_id=N``.

Every write replaces the folder of its batch, so a batch replayed after a
failure overwrites what it wrote before instead of adding to it; together
with the checkpoint this gives exactly-once results. The offsets are written
last: a batch whose offsets are present is complete, and the position to
resume at is the largest ``until_offset`` per partition.

A job that catches up would spend most of its time on starting small
micro-batches. Records may therefore carry a column ``batch_id``, the
rate-capped batch they belong to. A micro-batch can then hold many of these:
counts restart in each, and its counts and offset ranges carry its id. They
are written under ``micro_batch=N``, and a replayed micro-batch replaces all of
its batches. Diagnostics name single records and stay together per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions import payload as P
from sightline.operators import counts as C
from sightline.operators import messages as M
from sightline.sources.tables import POSITION

OFFSETS_SCHEMA = (
    "topic STRING, `partition` INT, from_offset BIGINT, until_offset BIGINT, records BIGINT, batch_id BIGINT"
)


@dataclass
class CountingJob:
    """A per-batch count of sightings by ``key``, with its side outputs.

    ``usable_only`` leaves out sightings whose capture time gives no day.
    ``diagnostics`` names extra per-batch outputs: ``faces_without_vids``
    and ``face_counts``. ``after_batch`` is called with the micro-batch's id once
    it is fully written (used to stop or fail a run on purpose).
    """

    output: str
    key: Sequence[str]
    usable_only: bool = True
    zone: str | None = None
    diagnostics: Sequence[str] = ()
    after_batch: Callable[[int], None] | None = None
    quarantine_reasons: Sequence[str] = ("malformed", "bad_time")
    _fields: list[str] = field(init=False)

    def __post_init__(self) -> None:
        self._fields = [k for k in self.key if k != "vid"]

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        folder = "micro_batch" if "batch_id" in df.columns else "batch_id"
        df.write.mode("overwrite").parquet(f"{self.output}/{name}/{folder}={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        capped = [c for c in batch.columns if c == "batch_id"]
        records = batch.select("key", "value", *POSITION, "timestamp", *capped)
        classified = M.with_fields(
            M.classify_records(records, [*POSITION, "timestamp", "key", "value", *capped]), self.zone
        ).persist()
        try:
            ok = classified.where(F.col("status") == P.OK)
            counted = ok.where(F.col("capture_seconds").isNotNull()) if self.usable_only else ok
            fields = [*capped, *self._fields]
            compact = M.distinct_positions(M.with_all_vids(counted), [*fields, "vids"])
            counts = C.count_sightings(M.explode_vids(compact, fields), [*capped, *self.key])
            self._write(counts, "counts", batch_id)

            reason = F.when(F.col("status") == P.MALFORMED, F.lit("malformed")).when(
                (F.col("status") == P.OK) & F.col("capture_seconds").isNull(), F.lit("bad_time")
            )
            quarantined = classified.select(
                *POSITION, "timestamp", reason.alias("reason"), "key", F.col("value").alias("payload")
            ).where(F.col("reason").isin(*self.quarantine_reasons)).distinct()
            self._write(quarantined, "quarantine", batch_id)

            if "faces_without_vids" in self.diagnostics:
                bad = F.filter(
                    F.transform(
                        F.col("msg")["captureFaces"],
                        lambda f, i: F.struct(
                            i.cast("int").alias("face_index"),
                            f.isNull().alias("null_face"),
                            (f.isNull() | f["vids"].isNull()).alias("_bad"),
                        ),
                    ),
                    lambda x: x["_bad"],
                )
                faces = ok.select(*POSITION, bad.alias("bad")).where(F.size("bad") > 0).distinct()
                self._write(faces.select(*POSITION, F.inline("bad")).drop("_bad"), "faces_without_vids", batch_id)
            if "face_counts" in self.diagnostics:
                fc = ok.select(*POSITION, F.size(F.col("msg")["captureFaces"]).cast("int").alias("faces"))
                self._write(fc.distinct(), "face_counts", batch_id)

            ranges = (
                classified.select(*POSITION, *capped).distinct()
                .groupBy(*capped, "topic", "partition")
                .agg(
                    F.min("offset").alias("from_offset"),
                    (F.max("offset") + 1).alias("until_offset"),
                    F.count(F.lit(1)).alias("records"),
                )
            )
            self._write(ranges, "offsets", batch_id)
        finally:
            classified.unpersist()
        if self.after_batch is not None:
            self.after_batch(batch_id)

    def start(
        self, records: DataFrame, checkpoint: str, trigger: dict[str, object] | None = None
    ) -> StreamingQuery:
        """Start the job on a streaming DataFrame of topic records."""
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

    def counts_schema(self) -> str:
        types = {"capture_seconds": "BIGINT"}
        cols = ", ".join(f"{k} {types.get(k, 'STRING')}" for k in self.key)
        return f"{cols}, sightings BIGINT, batch_id BIGINT"


def read_output(spark: SparkSession, output: str, name: str, schema: str) -> DataFrame:
    """Read a per-batch output of a job; ``batch_id`` comes from the files or from the folder names."""
    return spark.read.schema(schema).parquet(f"{output}/{name}")


def read_counts(spark: SparkSession, job: CountingJob) -> DataFrame:
    df = read_output(spark, job.output, "counts", job.counts_schema())
    return df.select("batch_id", *job.key, "sightings")


def read_offsets(spark: SparkSession, output: str) -> DataFrame:
    df = read_output(spark, output, "offsets", OFFSETS_SCHEMA)
    return df.select("batch_id", "topic", "partition", "from_offset", "until_offset", "records")


def resume_positions(offsets: DataFrame) -> DataFrame:
    """Where the job resumes: the largest until_offset per partition."""
    return offsets.groupBy("topic", "partition").agg(F.max("until_offset").alias("next_offset"))


def daily_job(output: str, **kw) -> CountingJob:
    """Daily counter: sightings per vid, camera and UTC month-day within each batch."""
    return CountingJob(output=output, key=C.DAILY_KEY, usable_only=True, **kw)


def raw_time_job(output: str, **kw) -> CountingJob:
    """Raw-time counter: per batch, sightings by vid, camera, orgs and raw capture time, with diagnostics."""
    return CountingJob(
        output=output, key=C.RAW_TIME_KEY, usable_only=False,
        diagnostics=("faces_without_vids", "face_counts"), quarantine_reasons=("malformed",), **kw,
    )


def org_daily_job(output: str, **kw) -> CountingJob:
    """Organisation-day counter: per batch, sightings by vid, camera, orgs and UTC month-day."""
    return CountingJob(output=output, key=C.ORG_DAILY_KEY, usable_only=True, **kw)
