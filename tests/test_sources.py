"""Option building for the live topic source."""

import json

from sightline.sources import topic


def test_starting_offsets_name_every_partition():
    doc = json.loads(topic.starting_offsets("t", [2, 0, 1], {0: 15, 2: 7}))
    assert doc == {"t": {"0": 15, "1": topic.EARLIEST, "2": 7}}


def test_rate_cap_is_a_total_over_partitions():
    # 50 records per second per partition, 10 second batches, 12 partitions.
    assert topic.max_offsets_per_trigger(50, 10, 12) == 6000


def test_kafka_options():
    opts = topic.kafka_options("b:9092", "t", starting="earliest", max_offsets=6000, fail_on_data_loss=False)
    assert opts["subscribe"] == "t"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "6000"
    assert opts["failOnDataLoss"] == "false"


def test_starting_offsets_for_group(spark):
    positions = spark.createDataFrame(
        [("g", "t", 0, 10), ("g", "t", 2, 30), ("h", "t", 1, 99), ("g", "u", 1, 5)],
        "group_id string, topic string, `partition` int, committed_offset bigint",
    )
    doc = json.loads(topic.starting_offsets_for_group(positions, "g", "t", range(3)))
    assert doc == {"t": {"0": 10, "1": topic.EARLIEST, "2": 30}}
