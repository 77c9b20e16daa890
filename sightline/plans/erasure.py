"""Erase persons from the topic records and the archive on request."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.functions import payload as P
from sightline.functions.json_text import without_elements
from sightline.operators import messages as M
from sightline.sources import tables as T

REPORT = ["action", "faces_removed", "faces_left"]


def affected_records(classified: DataFrame, text: Column, persons: Sequence[str]) -> DataFrame:
    """Positions whose payload names one of ``persons``, with what to do and the faces to ``drop``.

    ``classified`` has ``status``, ``msg`` and the payload as ``text``. Faces of ok records are dropped whole. Any
    other record is removed if its text holds one of the ids anywhere.
    """
    ids = F.array(*[F.lit(p) for p in persons])
    faces = P.face_vid_texts(F.col("msg")["captureFaces"])
    drop = F.filter(
        F.transform(faces, lambda vids, i: F.when(F.coalesce(F.arrays_overlap(vids, ids), F.lit(False)), i)),
        lambda i: i.isNotNull(),
    )
    named = F.lit(False)
    for person in persons:
        named = named | text.contains(person)
    is_ok = F.col("status") == P.OK
    found = classified.select(
        *T.POSITION, "status", F.when(is_ok, drop).alias("drop"), F.when(is_ok, F.size(faces)).alias("faces"), named.alias("named"),
    ).where((F.size("drop") > 0) | (~is_ok & F.col("named"))).distinct()
    removed = F.when(F.col("status") == P.OK, F.size("drop"))
    return found.select(
        *T.POSITION, F.when(F.col("status") == P.OK, "rewritten").otherwise("removed").alias("action"),
        removed.cast("int").alias("faces_removed"), (F.col("faces") - removed).cast("int").alias("faces_left"), "drop",
    )


def _rewritten(rows: DataFrame, payload: str) -> DataFrame:
    """Take the faces in ``drop`` out of the column ``payload``; only the few affected rows pass through Python."""
    kept = [c for c in rows.columns if c != "drop"]
    is_bytes = dict(rows.dtypes)[payload] == "binary"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(payload).to_pylist()
            if is_bytes:
                texts = [t.decode() for t in texts]
            done = [without_elements(t, "captureFaces", set(d)) for t, d in zip(texts, batch.column("drop").to_pylist())]
            new = pa.array([t.encode() for t in done] if is_bytes else done, batch.column(payload).type)
            yield pa.RecordBatch.from_arrays([new if c == payload else batch.column(c) for c in kept], kept)

    return rows.mapInArrow(rewrite, rows.select(*kept).schema)


def without_persons(rows: DataFrame, affected: DataFrame, payload: str) -> DataFrame:
    """``rows`` without the removed records and faces; all copies of a record change."""
    untouched = rows.join(affected, T.POSITION, "left_anti")
    changed = rows.join(affected.where(F.col("action") == "rewritten").select(*T.POSITION, "drop"), T.POSITION)
    return untouched.unionByName(_rewritten(changed, payload))


def person_erasure(
    spark: SparkSession, folder: str, persons: Sequence[str] = ("8d83db9c97069113", "52cf7206d7c94bba"), out_dir: str | None = None
) -> DataFrame:
    """Write ``capture_records`` and ``capture_archive`` anew without ``persons``; returns every changed position.

    The new tables lie under ``out_dir`` with their usual names. The old ones are left in place: replace them when the new
    ones are checked.
    """
    out = out_dir or workspace.new_run_dir(spark, "person_erasure")
    records, archive = T.capture_records(spark, folder), T.capture_archive(spark, folder)
    sources = {
        "capture_records": (records, "value", M.classify_records(records, [*T.POSITION, "value"]), P.text_of_bytes(F.col("value"))),
        "capture_archive": (archive, "payload", M.classify_texts(archive, [*T.POSITION, "payload"]), F.col("payload")),
    }
    reports = []
    for source, (rows, payload, classified, text) in sources.items():
        affected = workspace.materialize(affected_records(classified, text, persons), f"{out}/affected/{source}")
        without_persons(rows, affected, payload).write.mode("errorifexists").parquet(T.table_path(out, source))
        reports.append(affected.select(F.lit(source).alias("source"), *T.POSITION, *REPORT))
    return reports[0].union(reports[1])
