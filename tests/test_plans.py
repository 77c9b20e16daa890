"""Physical plan properties that matter at scale."""

import re

import pytest

from sightline.plans import counts as PC
from sightline.plans import identity as PI
from tests.conftest import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: ([^\n]*)", df._jdf.queryExecution().toString())


@pytest.mark.parametrize(
    "job", [PC.daily_counts, PC.daily_counts_zoned, PC.capture_time_counts, PC.org_daily_counts]
)
def test_count_plans_parse_once_in_the_jvm(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    # The wrapped payload parse (the one with the _end marker) appears once; exact parses only in the
    # branches that follow it, for payloads that it cannot settle.
    parses = [line for line in plan.splitlines() if "StructField(_end" in line]
    assert len(parses) == 1
    always, branches = parses[0].split("lambdafunction(CASE WHEN", 1)
    assert always.count("StructField(_end") == 1 and " THEN " in branches.split("StructField(_end")[0]
    assert "Python" not in plan and "MapInPandas" not in plan
    # One exchange to drop landed copies, one for the count.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan


def test_count_plan_reads_only_needed_columns(spark):
    schemas = read_schemas(PC.daily_counts(spark, data_dir("sf0.001")))
    assert schemas and all("key" not in s and "timestampType" not in s for s in schemas)


def test_companion_pairs_cross_one_exchange(spark):
    plan = executed(PI.companion_pairs(spark, data_dir("sf0.001")))
    # One exchange to drop landed copies, one for the pairs.
    assert plan.count("Exchange hashpartitioning") == 2


def test_approximate_counts_hold_no_full_size_sketch_per_group(spark):
    plan = executed(PC.approx_distinct_vids_per_camera_day(spark, data_dir("sf0.001")))
    # This aggregate sorts once a task meets many groups; the other one holds a fixed-size buffer for each.
    groups = [line for line in plan.splitlines() if "vid" in line and "Aggregate(keys=[camera_id" in line]
    assert groups and all("ObjectHashAggregate" in line for line in groups)
