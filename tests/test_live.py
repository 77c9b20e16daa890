"""The live counting job on landed files: start positions, rate cap, replay and restart."""

import pytest
from pyspark.sql import functions as F
from sightline.functions import render
from sightline.plans import counts
from sightline.sources import tables as T
from sightline.streaming import live
from tests.conftest import data_dir

GROUP = "capture-rawcount-a"
KEY = ["vid", "camera_id", "org_ids", "capture_time"]


def land(spark, rows, path):
    rows.write.mode("append").parquet(path)


def arguments(tmp_path, *more):
    return [
        "live", "--group", GROUP, "--rate-cap", "300", "--landed", f"{tmp_path}/topic", "--out", f"{tmp_path}/out",
        "--checkpoint", f"{tmp_path}/checkpoint", "--positions", f"{data_dir('odd')}/offset_commits.parquet", "--once", *more,
    ]


def test_output_of_another_checkpoint_is_refused(spark, tmp_path):
    job = live.LiveCountJob(f"{tmp_path}/out", "g")
    job.process(spark.createDataFrame([], T.RECORDS_SCHEMA), 0)
    (tmp_path / "topic").mkdir()
    stream = spark.readStream.schema(T.RECORDS_SCHEMA).parquet(f"{tmp_path}/topic")
    with pytest.raises(ValueError, match="another checkpoint"):
        job.start(stream, f"{tmp_path}/new")


def test_result_line_of_a_daily_count(spark):
    rows = spark.createDataFrame([("a", "c1", "0427", 2)], "vid string, camera_id string, mmdd string, sightings long")
    assert rows.select(render.count_line(rows)).first()[0] == "--------------dida\tc1\t0427:2"


def test_count_lines_render_every_daily_count(spark, tmp_path):
    folder = data_dir("odd")
    rows = counts.count_lines(spark, folder, f"{tmp_path}/lines").select("line")
    want = {f"--------------did{r[0]}\t{r[1]}\t{r[2]}:{r[3]}" for r in counts.daily_counts(spark, folder).collect()}
    assert want and {r[0] for r in rows.collect()} == want
    assert spark.read.text(f"{tmp_path}/lines/lines").count() == len(want)
