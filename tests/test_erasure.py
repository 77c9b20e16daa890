"""Erased persons leave no face behind, and everything else stays as it was. Payloads here are made up."""

from collections import Counter

import pytest

from sightline.functions.json_text import without_elements
from sightline.plans import erasure
from sightline.sources import tables as T

PERSONS = ("8d83db9c97069113", "52cf7206d7c94bba")


@pytest.mark.parametrize("text,drop,want", [
    ('{"captureFaces":[{"a":1},{"b":[1,{"c":2}]},null]}', {1}, '{"captureFaces":[{"a":1},null]}'),
    ('{"captureFaces": [ 1 , 2 ] , "n":1.50}', {0, 1}, '{"captureFaces": [] , "n":1.50}'),
    ('{"x":"captureFaces:[1]","captureFaces":["],\\"[",3]}', {0}, '{"x":"captureFaces:[1]","captureFaces":[3]}'),
    ("{'captureFaces':['it\\'s',2],y:[5,6]}", {1}, "{'captureFaces':['it\\'s'],y:[5,6]}"),
    ('{captureFaces:[1,2],"capture\\u0046aces":[3,4]}', {0}, '{captureFaces:[1,2],"capture\\u0046aces":[4]}'),
    ('{"deep":{"captureFaces":[1,2]},"captureFaces":[]}', {0}, '{"deep":{"captureFaces":[1,2]},"captureFaces":[]}'),
])
def test_cuts_elements_only(text, drop, want):
    assert without_elements(text, "captureFaces", drop) == want


def test_copies_and_other_records(spark, tmp_path):
    faces = b'{"cameraId":"c","n":1.50,"captureFaces":[{"vids":["p","q"]},null,{"vids":["q"]}]}'
    values = [faces, faces, b'{"note":"p"}', b'{"note":"x"}', None, b'{"captureFaces":[{"vids":["p"', b'{"captureFaces":[{"vids":["pp"]}]}']
    offsets = [0, 0, 1, 2, 3, 4, 5]
    rows = [(None, v, "t", 0, o, None, 0) for o, v in zip(offsets, values)]
    spark.createDataFrame(rows, T.RECORDS_SCHEMA).write.parquet(f"{tmp_path}/in/capture_records.parquet")
    archive = [("t", 0, 9, None, None)]
    spark.createDataFrame(archive, T.ARCHIVE_SCHEMA).write.parquet(f"{tmp_path}/in/capture_archive.parquet")
    changed = erasure.person_erasure(spark, f"{tmp_path}/in", ["p"], f"{tmp_path}/out").collect()
    assert sorted(tuple(r)[3:] for r in changed) == [(0, "rewritten", 1, 2), (1, "removed", None, None), (4, "removed", None, None)]
    kept = Counter((r["offset"], r["value"] and bytes(r["value"])) for r in T.capture_records(spark, f"{tmp_path}/out").collect())
    short = b'{"cameraId":"c","n":1.50,"captureFaces":[null,{"vids":["q"]}]}'
    assert kept == Counter([(0, short), (0, short), (2, values[3]), (3, None), (5, values[6])])
