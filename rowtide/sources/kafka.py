"""Read CDC records from Kafka topics. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Record schema of Spark's Kafka source, also used by files that mirror topics.
BROKER_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def as_change_log(records: DataFrame) -> DataFrame:
    """Map Kafka records to the change log schema, plus ``source_topic`` and ``source_partition``.

    ``log_offset`` only orders records within a partition, so per-key order is preserved within each
    partition. Jobs that require a total order need a single-partition topic.
    """
    return records.select(
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("captured_at"),
        F.col("topic").alias("channel"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
    )


@dataclass(frozen=True)
class KafkaSource:
    """A source that reads all partitions of the topics matching the ``topics`` regex.

    New topics and partitions are discovered while the job runs. ``start`` applies only to the first
    run, because Spark stores it in the checkpoint. ``options`` is passed to Spark's reader.
    """

    servers: str
    topics: str
    start: str = "earliest"
    batch_records: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, min_partitions: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribePattern": self.topics,
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.batch_records),
            # Let Spark read offset ranges of a large partition in parallel.
            "minPartitions": str(min_partitions),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return as_change_log(spark.readStream.format("kafka").options(**options).load())
