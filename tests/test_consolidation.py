"""Tests that feed compaction does not drop, duplicate or reorder messages."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rowtide.sinks.buckets import ExactlyOnceFiles, count_copies, with_stored_sequence
from rowtide.sinks.consolidation import compact_feed
from rowtide.streaming.feeds import read_messages
from tests.helpers import failing_move, physical_plan
from tests.test_feeds import assert_buckets_in_order


@pytest.fixture
def sink(tmp_path) -> ExactlyOnceFiles:
    return ExactlyOnceFiles(str(tmp_path / "a feed"), buckets=2)


def publish_batch(
    spark, sink: ExactlyOnceFiles, batch_id: int, start: int, end: int
) -> None:
    messages = spark.range(start, end, numPartitions=1).selectExpr(
        "id AS log_offset",
        "'student_' || id % 5 AS msg_key",
        "sha2(string(id), 512) AS value",
    )
    sink.write(messages, batch_id, in_ranges=True)


def list_data_files(sink: ExactlyOnceFiles) -> set[Path]:
    return set(Path(sink.path).glob("batch_id=*/bucket=*/*.parquet"))


def assert_sink_contains(spark, sink: ExactlyOnceFiles, count: int) -> None:
    stored = with_stored_sequence(read_messages(spark, sink.path)).select(
        "log_offset", "key_seq"
    )
    assert sorted(stored.collect()) == [
        (offset, offset // 5 + 1) for offset in range(count)
    ]


def test_compaction_merges_small_files_and_skips_large_files(spark, sink):
    for batch_id, offset_range in enumerate(
        [(0, 10), (10, 20), (20, 3000), (3000, 3010), (3010, 3020)]
    ):
        publish_batch(spark, sink, batch_id, *offset_range)
    large_files = {
        file for file in list_data_files(sink) if file.stat().st_size >= 20_000
    }
    stats = compact_feed(spark, sink.path, target_bytes=20_000)
    assert (stats["files_before"], stats["files_after"]) == (10, 6)
    assert stats["bytes_after"] == sum(
        file.stat().st_size for file in list_data_files(sink)
    )
    assert len(large_files) == 2 and large_files < list_data_files(sink)

    publish_batch(spark, sink, 4, 3010, 3020)
    publish_batch(spark, sink, 5, 3020, 3030)
    assert_sink_contains(spark, sink, 3030)
    assert_buckets_in_order(sink)
    assert compact_feed(spark, sink.path)["files_after"] == 2
    assert spark.read.parquet(sink.path).count() == 3030


@pytest.mark.parametrize("moves", [1, 3, 4, 5, 8])
def test_failed_compaction_exposes_each_message_once_and_completes_on_retry(
    spark, sink, moves
):
    publish_batch(spark, sink, 0, 0, 10)
    publish_batch(spark, sink, 1, 10, 20)
    with failing_move(after=moves):
        compact_feed(spark, sink.path)
    assert_sink_contains(spark, sink, 20)
    visible_offsets = [
        row.log_offset for row in spark.read.parquet(sink.path).collect()
    ]
    assert len(visible_offsets) == len(set(visible_offsets))
    assert (
        compact_feed(spark, sink.path)["files_after"] == len(list_data_files(sink)) == 2
    )
    assert_buckets_in_order(sink)
    assert spark.read.parquet(sink.path).count() == 20


def test_compaction_does_not_shuffle_messages(spark, sink, monkeypatch):
    publish_batch(spark, sink, 0, 0, 10)
    publish_batch(spark, sink, 1, 10, 200)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert compact_feed(spark, sink.path)["files_after"] == 2
    assert plans and not any("Exchange" in plan for plan in plans)
    assert_buckets_in_order(sink)


def test_compaction_preserves_order_and_columns_with_mixed_schemas(
    spark, sink, setting
):
    setting("spark.sql.files.maxRecordsPerFile", "40")
    setting("spark.sql.files.maxPartitionBytes", "2k")
    publish_batch(spark, sink, -1, 0, 10)
    with_extra_column = spark.range(10, 400, numPartitions=3).selectExpr(
        "id AS log_offset",
        "'student_' || id % 5 AS msg_key",
        "string(id) AS value",
        "'x' AS op",
    )
    sink.write(with_extra_column, 9, in_ranges=True)
    publish_batch(spark, sink, 10, 400, 500)
    assert compact_feed(spark, sink.path)["files_after"] == 2
    assert_buckets_in_order(sink)
    stored = read_messages(spark, sink.path).select("log_offset", "op")
    assert sorted(stored.collect()) == [
        (n, "x" if 10 <= n < 400 else None) for n in range(500)
    ]


@pytest.mark.parametrize("chosen, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, sink, chosen, codec
):
    def read_codecs() -> set[str]:
        return {
            pq.read_metadata(file).row_group(0).column(0).compression
            for file in list_data_files(sink)
        }

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    publish_batch(session, sink, 0, 0, 10)
    publish_batch(session, sink, 1, 10, 20)
    assert read_codecs() == {codec}
    assert compact_feed(session, sink.path)["files_after"] == 2
    assert read_codecs() == {codec}


def test_count_copies_avoids_message_shuffle_unless_offsets_are_duplicated(spark, sink):
    publish_batch(spark, sink, 0, 0, 10)
    initial_counts = count_copies(
        read_messages(spark, sink.path).select("log_offset", "value")
    )
    assert "Exchange" not in physical_plan(initial_counts)
    assert sorted(initial_counts.drop("value").collect()) == [
        (offset, 1) for offset in range(10)
    ]

    publish_batch(spark, sink, 1, 8, 10)
    altered = spark.sql(
        "SELECT 0L AS log_offset, 'student_0' AS msg_key, 'altered' AS value"
    )
    sink.write(altered, 2, in_ranges=True)
    stored = with_stored_sequence(read_messages(spark, sink.path))
    final_counts = count_copies(
        stored.select("log_offset", "key_seq", "value"), lowest=["key_seq"]
    )
    expected = [
        (offset, offset // 5 + 1, 1 if offset < 8 else 2) for offset in range(10)
    ]
    assert sorted(final_counts.drop("value").collect()) == sorted(
        [*expected, (0, 3, 1)]
    )
