"""Activity and identity jobs against row-by-row computations over whole test tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from sightline.plans import identity as PI
from tests import brute
from tests.conftest import data_dir
from tests.records import EPOCH, ok

SCALES = ["odd", "sf0.01"]


def ts(seconds):
    return (EPOCH + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def usable(scale):
    for r in ok(scale):
        if r.seconds is not None:
            for _i, vid in r.sightings:
                yield r, vid


def b(s):
    return s.encode("utf-8")


def _face_sets(scale):
    for r in ok(scale):
        for i, f in enumerate(r.faces):
            if f[0] != "object":
                continue
            vids = f[1].get("vids")
            if vids is None or vids[0] != "array" or not vids[1]:
                continue
            yield r, i, sorted({brute.vid_text(e) for e in vids[1]}, key=b)


def _alias_pairs(scale):
    faces, recs = Counter(), defaultdict(set)
    for r, _i, ids in _face_sets(scale):
        for x in range(len(ids)):
            for y in range(x + 1, len(ids)):
                faces[(ids[x], ids[y])] += 1
                recs[(ids[x], ids[y])].add(r.pos)
    return {k: (faces[k], len(recs[k])) for k in faces}


def _components(scale):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in ok(scale):
        for _i, vid in r.sightings:
            parent.setdefault(vid, vid)
    for a, c in _alias_pairs(scale):
        ra, rc = find(a), find(c)
        if ra != rc:
            lo, hi = sorted((ra, rc), key=b)
            parent[hi] = lo
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    out = {}
    for ms in members.values():
        ident = min(ms, key=b)
        for v in ms:
            out[v] = (ident, len(ms))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_alias_pairs_and_components(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1]): (r[2], r[3]) for r in PI.vid_alias_pairs(spark, folder).collect()}
    assert got == _alias_pairs(scale)
    comps = {r[0]: (r[1], r[2]) for r in PI.vid_identity_components(spark, folder).collect()}
    assert comps == _components(scale)


@pytest.mark.parametrize("scale", SCALES)
def test_identity_daily_counts(spark, scale):
    comps = _components(scale)
    want = Counter()
    for r, _i, ids in _face_sets(scale):
        if r.seconds is None:
            continue
        for ident in {comps[v][0] for v in ids}:
            want[(ident, r.camera_id, r.mmdd)] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in PI.identity_daily_counts(spark, data_dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_companion_pairs(spark, scale):
    recs, cams = Counter(), defaultdict(set)
    per_record = defaultdict(list)
    for r, i, ids in _face_sets(scale):
        per_record[r.pos].append((r, i, ids))
    for faces in per_record.values():
        pairs = set()
        for r, i, ids in faces:
            for _r2, j, ids2 in faces:
                if i == j:
                    continue
                for a in ids:
                    for c in ids2:
                        if b(a) < b(c):
                            pairs.add((a, c))
        for p in pairs:
            recs[p] += 1
            cams[p].add(faces[0][0].camera_id)
    want = {p: (n, len(cams[p])) for p, n in recs.items() if n >= 2}
    got = {(r[0], r[1]): (r[2], r[3]) for r in PI.companion_pairs(spark, data_dir(scale)).collect()}
    assert got == want
