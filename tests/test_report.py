"""The published report equals a full count after every refresh, and leaves other dates alone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sightline.plans import report
from sightline.sources import tables as T

DAY = ["camera_id", "capture_date"]


def rows(df):
    return sorted(df.select(*DAY, *report.FIGURES).collect(), key=repr)


def test_untouched_dates_keep_their_files(spark, tmp_path):
    def captured(offset, day, vid):
        value = f'{{"cameraId":"c","captureTime":{day * 86400},"captureFaces":[{{"vids":["{vid}"]}}]}}'
        return (None, value.encode(), "t", 0, offset, dt.datetime(2026, 1, 1), 0)

    published = report.DayReport(str(tmp_path))
    published.refresh(spark.createDataFrame([captured(0, 0, "a"), captured(1, 1, "a")], T.RECORDS_SCHEMA))
    files = set(os.listdir(f"{tmp_path}/report/capture_date=1970-01-01"))
    published.refresh(spark.createDataFrame([captured(2, 1, "a"), captured(3, 1, "b")], T.RECORDS_SCHEMA))
    assert set(os.listdir(f"{tmp_path}/report/capture_date=1970-01-01")) == files
    assert {tuple(r)[1:] for r in published.read(spark).collect()} == {
        (dt.date(1970, 1, 1), 1, 1, 1, 1), (dt.date(1970, 1, 2), 3, 3, 3, 2),
    }
