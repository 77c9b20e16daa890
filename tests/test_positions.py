"""Position jobs against their reference SQL in DuckDB, over whole test tables."""

import datetime as dt

import duckdb
import pytest

from pyspark.sql import functions as F

from sightline.operators import offsets as O
from sightline.plans import positions_sql as SQL
from sightline.sources import tables as T
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("capture_records", "capture_archive", "offset_commits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def test_start_offsets_are_literals_for_the_scan(spark):
    records = O.from_positions(T.capture_records(spark, data_dir("odd")), {("t", 1): 70, ("t", 2): 5})
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = records._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,70)" in plan.split("PushedFilters")[1]
