"""File sinks that bucket messages by key and preserve order within each bucket.

A bucket is a directory of numbered files. Messages are *range-partitioned* on their sort columns,
so reading the files in numeric order yields sorted messages, while a hot key or skewed bucket is
still written by many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.hashing import hash_bucket
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.keys import with_business_key
from rowtide.operators.ordering import max_preceding, row_number, with_sliced_windows
from rowtide.rules import KeyRules
from rowtide.sinks.batches import batch_folder, commit_batch

DEFAULT_BUCKETS = 16

# Matches Spark part file names, capturing the task number and the file counter within that task.
FILE_NAME_PATTERN = r"part-(\d+)-[^/]*[.-]c(\d+)\.[^/]*"

_STORAGE_ORDER_COLUMNS = ("batch_id", "_task", "_file", "_row")


def get_feed_compression(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd, which compresses JSON well."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _with_bucket(messages_df: DataFrame, num_buckets: int) -> DataFrame:
    return messages_df.withColumn("bucket", hash_bucket(F.col("msg_key"), num_buckets))


def bucket_and_sort(
    messages_df: DataFrame, num_buckets: int, order: Sequence[str]
) -> DataFrame:
    """Hash ``msg_key`` into a ``bucket``, then range-partition and sort for writing by bucket.

    Sampling the range boundaries makes Spark compute everything since the last shuffle twice, so
    freshly parsed messages should be cached first.
    """
    partitioned_df = _with_bucket(messages_df, num_buckets).repartitionByRange(
        "bucket", *order
    )
    return partitioned_df.sortWithinPartitions("bucket", *order)


def bucket_and_sort_log(
    log_df: DataFrame, rules: KeyRules, num_buckets: int
) -> DataFrame:
    """Key a full stored log and order it like ``bucket_and_sort``, without caching it.

    The log is range-partitioned before parsing, so sampling the boundaries costs only a scan.
    """
    keyed_df = with_business_key(
        parse_envelopes(log_df.repartitionByRange("log_offset")), rules
    )
    return _bucket_in_arrival_order(
        keyed_df.select("log_offset", "msg_key", "payload"), num_buckets, True
    )


def _bucket_in_arrival_order(
    messages_df: DataFrame, num_buckets: int, in_ranges: bool
) -> DataFrame:
    """Like ``bucket_and_sort``, but skip the shuffle if already range-partitioned by offset."""
    sort_cols = [
        name
        for name in ("log_offset", "feed", "msg_key")
        if name in messages_df.columns
    ]
    if in_ranges:
        return _with_bucket(messages_df, num_buckets).sortWithinPartitions(
            "bucket", *sort_cols
        )
    return bucket_and_sort(messages_df, num_buckets, sort_cols)


def with_stored_place(stored: DataFrame) -> DataFrame:
    """Add each scanned row's position within its directory: ``_task``, ``_file`` and ``_row``."""
    task_id, file_index = (
        F.regexp_extract("_metadata.file_name", FILE_NAME_PATTERN, group)
        for group in (1, 2)
    )
    return stored.withColumns(
        {
            "_task": task_id.cast("int"),
            "_file": file_index.cast("int"),
            "_row": F.col("_metadata.row_index"),
        }
    )


def with_stored_sequence(
    stored: DataFrame, key_cols: Sequence[str] = ("msg_key",)
) -> DataFrame:
    """Add ``key_seq``, each message's per-key sequence number in storage order."""
    positions_df = stored if "_row" in stored.columns else with_stored_place(stored)
    sort_cols = [
        name for name in _STORAGE_ORDER_COLUMNS if name in positions_df.columns
    ]
    return with_sliced_windows(
        positions_df, key_cols, sort_cols, key_seq=row_number()
    ).drop(*_STORAGE_ORDER_COLUMNS[1:])


def count_copies(messages_df: DataFrame, lowest: Sequence[str] = ()) -> DataFrame:
    """Deduplicate stored messages and add each one's occurrence count as ``copies``.

    Duplicates may differ in the ``lowest`` columns, which take their minimum value. Offsets are
    counted first, so full messages are shuffled for comparison only if a ``log_offset`` repeats.
    """
    group_cols = [name for name in messages_df.columns if name not in lowest]
    if messages_df.groupBy("log_offset").count().filter("count > 1").isEmpty():
        return messages_df.select(
            *group_cols, *lowest, F.lit(1).cast("bigint").alias("copies")
        )
    min_exprs = (F.min(name).alias(name) for name in lowest)
    return messages_df.groupBy(*group_cols).agg(
        *min_exprs, F.count("*").alias("copies")
    )


def verify_feed(
    stored: DataFrame, expected_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Reconcile ``stored`` messages, which must include storage positions, with ``expected_df``.

    Returns per-bucket counts of ``expected``, ``missing``, ``repeated`` and ``unexpected``
    messages. ``overtaken`` counts out-of-order messages, whose first copy is stored after a higher
    offset with the same key. A message with a wrong key, bucket or value counts as both missing
    and unexpected.
    """
    digest = F.xxhash64("value").alias("digest")
    join_keys = ["log_offset", "msg_key", "bucket", "digest"]
    positions_df = stored.select(*join_keys[:-1], digest, *_STORAGE_ORDER_COLUMNS)
    actual_digests_df = (
        with_sliced_windows(
            positions_df,
            ["msg_key"],
            _STORAGE_ORDER_COLUMNS,
            furthest=max_preceding(F.col("log_offset")),
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("copies"),
            F.expr("every((furthest > log_offset) IS TRUE) AS late"),
        )
    )
    expected_digests_df = _with_bucket(expected_df, num_buckets).select(
        *join_keys[:-1], digest, F.lit(True).alias("due")
    )
    return (
        expected_digests_df.join(actual_digests_df, join_keys, "full")
        .groupBy("bucket")
        .agg(
            F.count("due").alias("expected"),
            F.expr("count_if(copies IS NULL) AS missing"),
            F.expr("count_if(copies > 1) AS repeated"),
            F.expr("count_if(due IS NULL) AS unexpected"),
            F.expr("count_if(late) AS overtaken"),
        )
    )


@dataclass(frozen=True)
class ExactlyOnceFiles:
    """Commits each batch atomically and exactly once to ``path/batch_id=<n>/bucket=<b>``."""

    path: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def batch_folders(self) -> tuple[str, ...]:
        return (self.path,)

    def write(
        self, messages_df: DataFrame, batch_id: int, in_ranges: bool = False
    ) -> None:
        sorted_df = _bucket_in_arrival_order(messages_df, self.buckets, in_ranges)
        compression = get_feed_compression(messages_df.sparkSession)
        commit_batch(sorted_df, self.path, batch_id, "bucket", compression=compression)


@dataclass(frozen=True)
class AtLeastOnceFiles:
    """Appends batches in the same layout as ``ExactlyOnceFiles``, without a commit step.

    A batch that is retried after a failure is appended again; readers can identify duplicates by
    ``log_offset``.
    """

    path: str
    buckets: int = DEFAULT_BUCKETS
    batch_folders = ()

    def write(
        self, messages_df: DataFrame, batch_id: int, in_ranges: bool = False
    ) -> None:
        sorted_df = _bucket_in_arrival_order(messages_df, self.buckets, in_ranges)
        sorted_df.write.parquet(batch_folder(self.path, batch_id), "append", "bucket")
