"""Write keyed messages to a Kafka topic, preserving per-key order.

Kafka only guarantees ordering per producer and partition. Each topic partition is therefore written
by a single task, which streams its sorted share of the batch. This limit on parallelism comes from
Kafka; use ``operators.load`` to estimate the load on each partition in advance.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.hashing import kafka_partition

# Headers that together identify a record's origin. Every source provides log_offset.
ORIGIN_HEADERS = ("log_offset", "feed", "source_topic", "source_partition")

# Require acks from all replicas, and allow one in-flight request so retries cannot reorder messages.
PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "5",
    "max.in.flight.requests.per.connection": "1",
}


def to_topic_records(
    messages: DataFrame, num_partitions: int, *extra_columns: str
) -> DataFrame:
    """Convert messages to UTF-8 Kafka records, partitioned as by Kafka's default partitioner."""
    return messages.select(
        "log_offset",
        "topic",
        kafka_partition(F.col("msg_key"), num_partitions).alias("partition_no"),
        F.col("msg_key").cast("binary").alias("key_bytes"),
        F.col("value").cast("binary").alias("value_bytes"),
        *extra_columns,
    )


@dataclass(frozen=True)
class KafkaSink:
    """At-least-once Kafka sink. Requires Spark's Kafka connector on the classpath.

    The connector is not transactional, so a retried task or batch resends its records.
    Consumers can deduplicate on ``ORIGIN_HEADERS``.

    Disable ``idempotent`` for brokers too old to support it. ``settings`` is passed to the producer.
    """

    servers: str
    partitions: int
    idempotent: bool = True
    settings: Mapping[str, str] = field(default_factory=dict)
    batch_folders = ()

    def writer_options(self) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.servers,
            "enable.idempotence": str(self.idempotent).lower(),
            **PRODUCER_SETTINGS,
            **self.settings,
        }
        return {f"kafka.{name}": value for name, value in settings.items()}

    def connector_rows(self, messages: DataFrame) -> DataFrame:
        """Build the connector's input rows, with one task per topic partition, in arrival order."""
        origin_columns = [name for name in ORIGIN_HEADERS if name in messages.columns]
        headers = (
            f"named_struct('key', '{name}', 'value', binary(string({name})))"
            for name in origin_columns
        )
        return (
            to_topic_records(messages, self.partitions, *origin_columns[1:])
            .repartitionById(self.partitions, "partition_no")
            .sortWithinPartitions("topic", *origin_columns)
            .selectExpr(
                "topic",
                "partition_no AS partition",
                "key_bytes AS key",
                "value_bytes AS value",
                f"array({', '.join(headers)}) AS headers",
            )
        )

    def write(
        self, messages: DataFrame, batch_id: int, in_ranges: bool = False
    ) -> None:
        self.connector_rows(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()
