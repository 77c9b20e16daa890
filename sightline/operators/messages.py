"""Classify capture payloads and flatten them into sightings.

A *sighting* is one virtual id (vid) listed on one face of an ``ok`` capture
message, together with the message's camera, organisation text and raw
capture time. Every count in this package is built from sightings.

Landed tables may hold the same position more than once (identical rows).
Queries first reduce each record to the few columns they need, *then* drop
repeated positions with ``distinct()``: the parse runs map-side, and only the
compact rows cross the shuffle, hash-aggregated with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import payload as P
from sightline.sources.tables import POSITION

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def _classify(df: DataFrame, text: Column, utf8_ok: Column, keep: Sequence[str]) -> DataFrame:
    staged = df.select(*keep, text.alias("_text"), utf8_ok.alias("_utf8"))
    # explode() of an array is a generator: Catalyst keeps later filters above it,
    # so the JSON parse stays a single expression in the plan.
    parsed = staged.select(
        *keep, "_text", "_utf8",
        F.explode(F.transform(
            F.array(P.parse_wrapped(F.col("_text"), F.col("_utf8"))), lambda w: P.settled(F.col("_text"), w)
        )).alias("_w"),
    )
    return parsed.select(
        *keep,
        P.payload_status(F.col("_text"), F.col("_utf8"), F.col("_w")).alias("status"),
        P.message_of(F.col("_w")).alias("msg"),
    )


def classify_records(records: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Landed records (binary ``value``) -> ``keep`` columns plus ``status`` and ``msg``."""
    text = P.text_of_bytes(F.col("value"))
    return _classify(records, text, F.coalesce(P.is_utf8(text), F.lit(True)), keep)


def classify_texts(envelopes: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Text envelopes (``payload`` already decoded) -> ``keep`` plus ``status`` and ``msg``."""
    return _classify(envelopes, F.col("payload"), F.lit(True), keep)


def with_fields(classified: DataFrame, zone: str | None = None) -> DataFrame:
    """Add the defaulted text fields and the day keys derived from the capture time.

    ``camera_id``, ``org_ids``, ``capture_time`` as text; ``capture_seconds``,
    ``capture_ts`` and ``mmdd`` (UTC, or ``zone`` when given) are null when the
    time is unusable.
    """
    msg = F.col("msg")
    out = classified.withColumns(
        {
            "camera_id": P.camera_text(msg),
            "org_ids": P.orgs_text(msg),
            "capture_time": P.time_text(msg),
        }
    )
    secs = P.usable_seconds(F.col("capture_time"))
    out = out.withColumn("capture_seconds", secs)
    s = F.col("capture_seconds")
    date = P.utc_date(s) if zone is None else P.zone_date(s, zone)
    return out.withColumns({"capture_ts": P.instant(s), "mmdd": P.month_day(date)})


def ok_messages(records: DataFrame, keep: Sequence[str] = ENVELOPE, zone: str | None = None) -> DataFrame:
    """Landed rows with status ok, with fields (copies not yet removed)."""
    classified = classify_records(records, keep)
    return with_fields(classified.where(F.col("status") == P.OK), zone)


def with_face_vids(df: DataFrame) -> DataFrame:
    """Add ``face_vids``: per face the vid texts, null for a null face or missing vids."""
    return df.withColumn("face_vids", P.face_vid_texts(F.col("msg")["captureFaces"]))


def with_all_vids(df: DataFrame) -> DataFrame:
    """Add ``vids``: every vid text of the message, faces concatenated in order."""
    faces = P.face_vid_texts(F.col("msg")["captureFaces"])
    return df.withColumn("vids", F.flatten(F.filter(faces, lambda v: v.isNotNull())))


def distinct_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per position, keeping ``columns`` (rows at one position are identical)."""
    cols = [c for c in POSITION if c not in columns] + list(columns)
    return df.select(*cols).distinct()


def explode_vids(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``vids``, repeats kept.

    explode_outer plus a null filter instead of explode: a plain explode lets
    Catalyst infer a ``size(vids) > 0`` filter and push it below the
    projection, which would compute the vids array a second time.
    """
    out = df.select(*keep, F.explode_outer("vids").alias("vid"))
    return out.where(F.col("vid").isNotNull())


def usable_sightings(
    records: DataFrame, keys: Sequence[str], zone: str | None = None, dedupe: bool = True
) -> DataFrame:
    """Sightings of distinct ok records with a usable time, with the columns ``keys``.

    ``keys`` may name vid plus any field column (camera_id, org_ids,
    capture_time, capture_seconds, capture_ts, mmdd). ``dedupe=False`` skips
    collapsing landed copies, for streams whose source yields each position once.
    """
    msgs = with_all_vids(ok_messages(records, ENVELOPE, zone)).where(
        F.col("capture_seconds").isNotNull()
    )
    fields = [k for k in keys if k != "vid"]
    compact = distinct_positions(msgs, fields + ["vids"]) if dedupe else msgs
    return explode_vids(compact, fields)


def all_sightings(records: DataFrame, keys: Sequence[str], dedupe: bool = True) -> DataFrame:
    """Sightings of distinct ok records, unusable times included."""
    msgs = with_all_vids(ok_messages(records, ENVELOPE))
    fields = [k for k in keys if k != "vid"]
    compact = distinct_positions(msgs, fields + ["vids"]) if dedupe else msgs
    return explode_vids(compact, fields)


def sightings_table(records: DataFrame) -> DataFrame:
    """Every sighting with its position, face index and text fields."""
    msgs = with_face_vids(ok_messages(records, ENVELOPE))
    compact = distinct_positions(msgs, ["camera_id", "org_ids", "capture_time", "face_vids"])
    faces = compact.select(
        *POSITION, "camera_id", "org_ids", "capture_time",
        F.posexplode("face_vids").alias("face_index", "vids"),
    )
    return faces.select(
        *POSITION,
        F.col("face_index").cast("int").alias("face_index"),
        F.explode("vids").alias("vid"),
        "camera_id", "org_ids", "capture_time",
    )
