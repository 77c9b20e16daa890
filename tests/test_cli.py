"""The command line runs a named batch job and writes its result."""

from sightline import cli
from sightline.plans import counts
from tests.conftest import data_dir


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "daily")
    assert cli.main(["daily_counts", data_dir("odd"), out]) == 0
    assert spark.read.parquet(out).count() == counts.daily_counts(spark, data_dir("odd")).count()
