"""Counting and message jobs against row-by-row computations over whole test tables."""

import datetime as dt
import zoneinfo
from collections import Counter, defaultdict

import pytest

from sightline.plans import counts as PC
from tests.conftest import data_dir
from tests.records import EPOCH, ok, records

SCALES = ["odd", "sf0.01"]


def naive(t):
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def as_dict(df, n_key):
    return {tuple(r[:n_key]): tuple(r[n_key:]) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_raw_time_and_org_counts(spark, scale):
    raw, org = Counter(), Counter()
    for r in ok(scale):
        for _i, vid in r.sightings:
            raw[(vid, r.camera_id, r.org_ids, r.capture_time)] += 1
            if r.seconds is not None:
                org[(vid, r.camera_id, r.org_ids, r.mmdd)] += 1
    folder = data_dir(scale)
    assert {k: v[0] for k, v in as_dict(PC.capture_time_counts(spark, folder), 4).items()} == dict(raw)
    assert {k: v[0] for k, v in as_dict(PC.org_daily_counts(spark, folder), 4).items()} == dict(org)


@pytest.mark.parametrize("scale", SCALES)
def test_zoned_counts(spark, scale):
    tz = zoneinfo.ZoneInfo("Asia/Shanghai")
    want = Counter()
    for r in ok(scale):
        if r.seconds is None:
            continue
        day = r.capture_ts.astimezone(tz).strftime("%m%d")
        for _i, vid in r.sightings:
            want[(vid, r.camera_id, day)] += 1
    got = {k: v[0] for k, v in as_dict(PC.daily_counts_zoned(spark, data_dir(scale)), 3).items()}
    assert got == dict(want)


def _usable_sightings(scale):
    for r in ok(scale):
        if r.seconds is not None:
            for _i, vid in r.sightings:
                yield r, vid


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_and_hourly(spark, scale):
    vids, n = defaultdict(set), Counter()
    hv, hn = defaultdict(set), Counter()
    for r, vid in _usable_sightings(scale):
        vids[(r.camera_id, r.mmdd)].add(vid)
        n[(r.camera_id, r.mmdd)] += 1
        h = naive(EPOCH + dt.timedelta(seconds=r.seconds - r.seconds % 3600))
        hv[(r.camera_id, h)].add(vid)
        hn[(r.camera_id, h)] += 1
    folder = data_dir(scale)
    want = {k: (len(vids[k]), n[k]) for k in n}
    assert as_dict(PC.distinct_vids_per_camera_day(spark, folder), 2) == want
    approx = as_dict(PC.approx_distinct_vids_per_camera_day(spark, folder), 2)
    assert approx.keys() == want.keys()
    for k, (d, s) in want.items():
        est, s2 = approx[k]
        assert s2 == s
        assert abs(est - d) <= (2 if d < 40 else 0.05 * d)
    assert as_dict(PC.hourly_camera_sightings(spark, folder), 2) == {k: (hn[k], len(hv[k])) for k in hn}


@pytest.mark.parametrize("scale", SCALES)
def test_camera_day_volume(spark, scale):
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for r in ok(scale):
        if r.seconds is None:
            continue
        a = acc[(r.camera_id, r.capture_ts.date())]
        a[0] += 1
        a[1] += len(r.faces)
        a[2] += len(r.sightings)
        a[3].update(v for _i, v in r.sightings)
    want = {k: (a[0], a[1], a[2], len(a[3])) for k, a in acc.items()}
    assert as_dict(PC.camera_day_volume(spark, data_dir(scale)), 2) == want


@pytest.mark.parametrize("scale", SCALES)
def test_top_vids_and_heavy_hitters(spark, scale):
    per_cam = defaultdict(Counter)
    total = Counter()
    for r in ok(scale):
        for _i, vid in r.sightings:
            per_cam[r.camera_id][vid] += 1
            total[vid] += 1
    want = {}
    for cam, c in per_cam.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (vid, n) in enumerate(ranked, 1):
            want[(cam, i)] = (vid, n)
    folder = data_dir(scale)
    assert as_dict(PC.top_vids_per_camera(spark, folder, salts=4), 2) == want
    n = sum(total.values())
    got = {r["vid"]: r["sightings_estimate"] for r in PC.heavy_hitter_vids(spark, folder).collect()}
    for vid, c in total.items():
        if c >= 0.001 * n:
            assert vid in got
    for vid, est in got.items():
        assert total[vid] >= 0.0005 * n
        assert abs(est - total[vid]) <= 0.0005 * n


def _retries(scale):
    by_part = defaultdict(list)
    for r in records(scale):
        by_part[(r.topic, r.partition)].append(r)
    out = {}
    for rows in by_part.values():
        rows.sort(key=lambda r: r.offset)
        for prev, cur in zip(rows, rows[1:]):
            blank = cur.value is None or cur.value.strip(b" \t\n\r\x0b\x0c") == b""
            if not blank and cur.key == prev.key and cur.value == prev.value:
                out[cur.pos] = prev.offset
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_retry_free_daily_counts(spark, scale):
    retries = _retries(scale)
    want = Counter()
    for r in ok(scale):
        if r.seconds is None or r.pos in retries:
            continue
        for _i, vid in r.sightings:
            want[(vid, r.camera_id, r.mmdd)] += 1
    got = {k: v[0] for k, v in as_dict(PC.retry_free_daily_counts(spark, data_dir(scale), block=300), 3).items()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_per_batch_counts(spark, scale):
    first = {}
    for r in records(scale):
        k = (r.topic, r.partition)
        first[k] = min(first.get(k, r.offset), r.offset)
    daily, raw = Counter(), Counter()
    for r in ok(scale):
        f = first[(r.topic, r.partition)]
        for _i, vid in r.sightings:
            raw[((r.offset - f) // 500, vid, r.camera_id, r.org_ids, r.capture_time)] += 1
            if r.seconds is not None:
                daily[((r.offset - f) // 5000, vid, r.camera_id, r.mmdd)] += 1
    folder = data_dir(scale)
    assert {k: v[0] for k, v in as_dict(PC.per_batch_daily_counts(spark, folder), 4).items()} == dict(daily)
    assert {k: v[0] for k, v in as_dict(PC.per_batch_raw_time_counts(spark, folder), 5).items()} == dict(raw)


@pytest.mark.parametrize("scale", SCALES)
def test_count_lines_and_export(spark, scale):
    folder = data_dir(scale)
    lines = PC.count_lines(spark, folder).collect()
    for r in lines:
        assert r["line"].startswith("-" * 14 + "did" + r["vid"] + "\t" + r["camera_id"] + "\t" + r["mmdd"] + ":")
    want = Counter()
    for r, vid in _usable_sightings(scale):
        want[(vid, r.camera_id, r.capture_ts.date())] += 1
    got = Counter((r["vid"], r["camera_id"], r["capture_date"]) for r in PC.sightings_by_day_export(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_archive_backfill(spark, scale):
    live = {r.pos: r for r in records(scale)}
    arch = {r.pos: r for r in records(scale, "capture_archive")}
    union = {**arch, **live}
    want = Counter()
    for r in union.values():
        if r.status == "ok" and r.seconds is not None:
            for _i, vid in r.sightings:
                want[(vid, r.camera_id, r.mmdd)] += 1
    got = {k: v[0] for k, v in as_dict(PC.archive_backfill_daily_counts(spark, data_dir(scale)), 3).items()}
    assert got == dict(want)


def _kind(v):
    if v is None:
        return "absent"
    return {"null": "null", "string": "string", "number": "number", "bool": "boolean",
            "array": "array", "object": "object"}[v[0]]


@pytest.mark.parametrize("scale", SCALES)
def test_org_daily_volume(spark, scale):
    acc = defaultdict(lambda: [0, 0, set(), set()])
    for r in ok(scale):
        if r.seconds is None:
            continue
        a = acc[(r.org_ids, r.capture_ts.date())]
        a[0] += 1
        a[1] += len(r.sightings)
        a[2].add(r.camera_id)
        a[3].update(v for _i, v in r.sightings)
    want = {k: (a[0], a[1], len(a[2]), len(a[3])) for k, a in acc.items()}
    assert as_dict(PC.org_daily_volume(spark, data_dir(scale)), 2) == want
