"""Test the records and client options of the Kafka source and sinks, without a broker."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rowtide.sinks.kafka import KafkaSink
from rowtide.sources.kafka import KafkaSource, as_change_log
from rowtide.streaming.feeds import unfiltered_messages
from tests import brute_force
from tests.helpers import make_df

# Placeholder address; the tests never connect to it.
BOOTSTRAP_SERVERS = "broker.invalid:9092"


@pytest.fixture
def messages(spark):
    return spark.range(0, 300, numPartitions=3).selectExpr(
        "299 - id AS log_offset",
        "'changes' AS topic",
        "'é' || id % 7 AS msg_key",
        "string(id) AS value",
    )


def test_each_topic_partition_is_sent_in_order_by_one_task(messages):
    sink_df = (
        KafkaSink(BOOTSTRAP_SERVERS, 5)
        .connector_rows(messages)
        .withColumn("task", F.spark_partition_id())
    )
    offsets_by_partition = {}
    for row in sink_df.collect():
        assert row.task == row.partition == brute_force.murmur2(row.key) % 5
        offsets_by_partition.setdefault(row.partition, []).append(
            int(dict(row.headers)["log_offset"])
        )
    assert all(offsets == sorted(offsets) for offsets in offsets_by_partition.values())
    assert sum(map(len, offsets_by_partition.values())) == 300


def test_producer_options_preserve_order_on_retry():
    assert KafkaSink(
        BOOTSTRAP_SERVERS, 5, settings={"linger.ms": "20"}
    ).writer_options() == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.max.in.flight.requests.per.connection": "1",
        "kafka.linger.ms": "20",
    }


def test_source_topic_partition_and_offset_propagate_to_headers(spark):
    source_df = make_df(
        spark,
        key=[b'{"id":7}', None],
        value=[None, "坏".encode()],
        topic=["a", "b"],
        partition=[0, 3],
        offset=[4, 4],
        timestamp=[datetime(2025, 3, 3, tzinfo=UTC)] * 2,
    )
    assert as_change_log(source_df).drop("captured_at").collect() == [
        (4, "a", '{"id":7}', None, "a", 0),
        (4, "b", None, "坏", "b", 3),
    ]
    sink_df = KafkaSink(BOOTSTRAP_SERVERS, 1).connector_rows(
        unfiltered_messages(as_change_log(source_df), {})
    )
    assert [dict(row.headers) for row in sink_df.collect()] == [
        {"log_offset": b"4", "source_topic": b"a", "source_partition": b"0"},
        {"log_offset": b"4", "source_topic": b"b", "source_partition": b"3"},
    ]


def test_source_limits_offsets_per_trigger():
    options = KafkaSource(
        BOOTSTRAP_SERVERS, r"crm\..*", "latest", batch_records=10
    ).reader_options(8)
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "10",
    )
