"""Distinct records of a test folder with their row-by-row classification."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow.parquet as pq

from tests import brute
from tests.conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class Record:
    topic: str
    partition: int
    offset: int
    timestamp: dt.datetime
    key: bytes | None
    value: bytes | None
    status: str
    msg: object = None
    camera_id: str = ""
    org_ids: str = ""
    capture_time: str = "0"
    seconds: int | None = None
    faces: list = field(default_factory=list)
    sightings: list = field(default_factory=list)

    @property
    def pos(self):
        return (self.topic, self.partition, self.offset)

    @property
    def capture_ts(self):
        return None if self.seconds is None else EPOCH + dt.timedelta(seconds=self.seconds)

    @property
    def mmdd(self):
        return None if self.seconds is None else self.capture_ts.strftime("%m%d")


@lru_cache(maxsize=None)
def records(scale: str, table: str = "capture_records") -> list[Record]:
    t = pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()
    seen = {}
    for r in t:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    out = []
    for r in seen.values():
        value = r.get("value")
        if table == "capture_archive":
            value = None if r["payload"] is None else r["payload"].encode("utf-8")
        status, msg = brute.classify(value)
        rec = Record(r["topic"], r["partition"], r["offset"], r["timestamp"], r.get("key"), value, status, msg)
        if msg is not None:
            rec.camera_id = brute.field_text(msg, "cameraId", "")
            rec.org_ids = brute.field_text(msg, "orgIds", "")
            rec.capture_time = brute.field_text(msg, "captureTime", "0")
            rec.seconds = brute.usable_seconds(rec.capture_time)
            if status == "ok":
                rec.faces = msg[1]["captureFaces"][1]
                rec.sightings = brute.sightings(msg)
        out.append(rec)
    return out


def ok(scale: str) -> list[Record]:
    return [r for r in records(scale) if r.status == "ok"]
