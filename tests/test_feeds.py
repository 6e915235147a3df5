"""Tests for feed behavior with restarts, failures and small micro-batches."""

import json
import threading
import time
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.plans import publishing
from rowtide.plans.inputs import TYPED_FEEDS, Inputs
from rowtide.plans.registry import JOBS
from rowtide.plans.sql import load_statements
from rowtide.rules import KeyRule
from rowtide.sinks.batches import batch_folder
from rowtide.sinks.buckets import (
    AtLeastOnceFiles,
    ExactlyOnceFiles,
    verify_feed,
    with_stored_sequence,
)
from rowtide.sources.files import FileSource
from rowtide.streaming import feeds
from rowtide.streaming.ordered import OrderedStream, read_ordered_stream
from rowtide.streaming.runner import CATCH_UP, Schedule
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    change,
    make_df,
    split_by_offset,
    write_landing_file,
    make_change_log,
    read_table,
    run_sql,
)

SPECIAL_CHARS_FOLDER = "landing é+1"


@dataclass
class FaultInjectingSink:
    """Sink wrapper that injects a one-time failure during or after writing each selected batch."""

    sink: feeds.Sink
    during: set[int] = field(default_factory=set)
    after: set[int] = field(default_factory=set)
    attempts: list[int] = field(default_factory=list)

    @property
    def batch_folders(self):
        return self.sink.batch_folders

    def write(self, messages, batch_id, in_ranges=False):
        self.attempts.append(batch_id)
        if batch_id in self.during:
            self.during.remove(batch_id)
            messages = messages.withColumn(
                "value", F.raise_error("lost a disk").cast("string")
            )
        self.sink.write(messages, batch_id, in_ranges)
        if batch_id in self.after:
            self.after.remove(batch_id)
            raise RuntimeError("lost power")


@pytest.fixture
def log(awkward_dir):
    return read_table(awkward_dir, "change_log")


@pytest.fixture
def landing(spark, log, tmp_path) -> OrderedStream:
    for part in split_by_offset(log, 3):
        write_landing_file(part, tmp_path / "landing")
    return read_ordered_stream(
        spark, FileSource(f"{tmp_path}/landing"), batch_bytes=1, in_ranges=True
    )


def schedule_with_restarts(max_restarts: int) -> Schedule:
    return Schedule(
        until_caught_up=True, restarts=max_restarts, restart_delay_seconds=0
    )


def offsets(table) -> Counter:
    return Counter(table["log_offset"].to_pylist())


def published_offsets(spark, sink) -> Counter:
    return offsets(feeds.read_messages(spark, sink.path).toArrow())


def test_micro_batches_with_failures_match_single_batch_result(
    spark, awkward_dir, landing, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    rules = (inputs.profile("main"), inputs.catalog, inputs.key_rules)
    sink = FaultInjectingSink(
        ExactlyOnceFiles(f"{tmp_path}/feed"), during={1}, after={2}
    )
    messages = landing.transform(feeds.business_messages, *rules)
    feeds.publish(messages, sink, f"{tmp_path}/progress", schedule_with_restarts(2))

    assert sink.attempts == [0, 1, 1, 2, 2]
    columns = ["log_offset", "topic", "msg_key", "key_kind", "value"]
    expected = feeds.business_messages(inputs.log(), *rules).select(columns).toArrow()
    assert_same_rows(
        feeds.read_messages(spark, sink.sink.path).select(columns), expected
    )


def assert_buckets_in_order(sink) -> None:
    """Assert each bucket holds only its own keys, in offset order when files are sorted by path."""
    for bucket in range(sink.buckets):
        files = sorted(Path(sink.path).glob(f"batch_id=*/bucket={bucket}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert rows == sorted(rows, key=lambda row: row["log_offset"])
        assert {
            brute_force.bucket_for_key(row["msg_key"], sink.buckets) for row in rows
        } == {bucket}


def publish_folder(spark, tmp_path, **options) -> ExactlyOnceFiles:
    sink = ExactlyOnceFiles(f"{tmp_path}/feed", buckets=3)
    log = read_ordered_stream(
        spark, FileSource(f"{tmp_path}/{SPECIAL_CHARS_FOLDER}"), **options
    )
    feeds.publish(
        log.transform(feeds.unfiltered_messages, {}), sink, f"{tmp_path}/p", CATCH_UP
    )
    return sink


def test_publishes_files_in_offset_order_with_reversed_mtimes(spark, log, tmp_path):
    for index, part in enumerate(split_by_offset(log, 12)):
        write_landing_file(part, tmp_path / SPECIAL_CHARS_FOLDER, days_back=10 * index)
    sink = publish_folder(spark, tmp_path, batch_bytes=1, in_ranges=True)
    assert len(list(Path(sink.path).glob("batch_id=*"))) == 12
    assert published_offsets(spark, sink) == offsets(log)
    assert_buckets_in_order(sink)


def test_files_with_overlapping_offset_ranges_are_sorted_and_split_into_batches(
    spark, log, tmp_path
):
    spark.createDataFrame(log).repartition(8).write.parquet(
        f"{tmp_path}/{SPECIAL_CHARS_FOLDER}"
    )
    total_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / SPECIAL_CHARS_FOLDER).glob("*.parquet")
    )
    sink = publish_folder(spark, tmp_path, batch_bytes=total_bytes // 2)
    rows_per_batch = Counter(
        row.batch_id for row in feeds.read_messages(spark, sink.path).collect()
    )
    assert len(rows_per_batch) > 1 and max(rows_per_batch.values()) < 0.6 * log.num_rows
    assert published_offsets(spark, sink) == offsets(log)
    assert_buckets_in_order(sink)


@pytest.mark.parametrize("ordered", [True, False])
def test_publishes_file_with_month_old_mtime(spark, log, tmp_path, ordered):
    source = FileSource(f"{tmp_path}/landing")
    sink = ExactlyOnceFiles(f"{tmp_path}/feed")
    for part, days_back in zip(split_by_offset(log, 2), (0, 30)):
        write_landing_file(part, tmp_path / "landing", days_back)
        stream = read_ordered_stream(spark, source) if ordered else source.stream(spark)
        messages = stream.transform(feeds.unfiltered_messages, {})
        feeds.publish(messages, sink, f"{tmp_path}/progress", CATCH_UP)
    assert published_offsets(spark, sink) == offsets(log)


def test_late_file_fails_feed_unless_accept_late_is_set(spark, log, tmp_path):
    low_offset_part, high_offset_part = split_by_offset(log, 2)
    write_landing_file(high_offset_part, tmp_path / SPECIAL_CHARS_FOLDER)
    sink = publish_folder(spark, tmp_path)
    write_landing_file(low_offset_part, tmp_path / SPECIAL_CHARS_FOLDER)
    with pytest.raises(StreamingQueryException, match="has been passed"):
        publish_folder(spark, tmp_path)
    assert published_offsets(spark, sink) == offsets(high_offset_part)
    publish_folder(spark, tmp_path, accept_late=True)
    assert published_offsets(spark, sink) == offsets(log)


@pytest.mark.parametrize(
    "job", ["ordered_partitions", "rekey_history", "snapshot_then_follow"]
)
def test_preserves_stored_order_when_tasks_write_multiple_files(
    spark, awkward_dir, setting, job
):
    setting("spark.sql.files.maxRecordsPerFile", "20")
    assert_same_rows(
        JOBS[job](spark, awkward_dir), run_sql(awkward_dir, load_statements()[job])
    )


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = spark.range(8000).selectExpr(
        "hash(id) * 10000L + id AS log_offset", "'k' AS msg_key"
    )
    sink = ExactlyOnceFiles(str(tmp_path))
    sink.write(messages, 0)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/bucket=*/*.parquet")
    ]
    assert len(row_counts) == 4
    assert max(row_counts) < 3000
    stored = with_stored_sequence(feeds.read_messages(spark, sink.path)).orderBy(
        "log_offset"
    )
    assert [row.key_seq for row in stored.collect()] == list(range(1, 8001))


def test_verify_feed_reports_each_discrepancy_type(spark, tmp_path):
    def make_messages(*log_offsets: int):
        return make_df(spark, log_offset=log_offsets).selectExpr(
            "*", "'k' AS msg_key", "'v' AS value"
        )

    sink = ExactlyOnceFiles(str(tmp_path), buckets=1)
    sink.write(make_messages(1, 2, 4), 0)
    sink.write(
        make_messages(1, 2, 3, 9).union(
            make_messages(5).withColumn("value", F.lit("altered"))
        ),
        1,
    )
    report = verify_feed(
        feeds.read_messages(spark, sink.path), make_messages(*range(1, 8)), sink.buckets
    )
    assert report.collect() == [(0, 7, 3, 2, 2, 1)]


def test_failed_batch_is_not_visible_and_replayed_batch_is_not_rewritten(
    spark, log, landing, tmp_path
):
    sink = FaultInjectingSink(
        ExactlyOnceFiles(f"{tmp_path}/feed"), after={0}, during={1}
    )
    messages = landing.transform(feeds.unfiltered_messages, {})
    files_per_run = []
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            feeds.publish(messages, sink, f"{tmp_path}/progress", CATCH_UP)
        assert offsets(spark.read.parquet(sink.sink.path).toArrow()) == offsets(
            split_by_offset(log, 3)[0]
        )
        files_per_run.append(set(Path(sink.sink.path).glob("batch_id=*/*/*.parquet")))
    assert files_per_run[0] == files_per_run[1]


def test_at_least_once_sink_duplicates_replayed_batch_without_data_loss(
    spark, log, landing, tmp_path
):
    sink = FaultInjectingSink(AtLeastOnceFiles(f"{tmp_path}/feed"), after={1})
    messages = landing.transform(feeds.unfiltered_messages, {})
    feeds.publish(messages, sink, f"{tmp_path}/progress", schedule_with_restarts(1))
    assert published_offsets(spark, sink.sink) == offsets(log) + offsets(
        split_by_offset(log, 3)[1]
    )


def test_monitor_outputs_match_sink_after_crash(spark, log, landing, tmp_path):
    sink = FaultInjectingSink(ExactlyOnceFiles(f"{tmp_path}/feed"), after={1})
    monitors = feeds.Monitors(raw=f"{tmp_path}/raw", debug=f"{tmp_path}/debug")
    messages = landing.transform(feeds.unfiltered_messages, {})
    feeds.publish(
        messages, sink, f"{tmp_path}/progress", schedule_with_restarts(1), monitors
    )
    for output_dir in (sink.sink.path, monitors.raw, monitors.debug):
        assert offsets(spark.read.parquet(output_dir).toArrow()) == offsets(log)


def test_rejects_new_checkpoint_for_existing_output(spark, log, tmp_path):
    write_landing_file(log, tmp_path / "landing")
    sink = ExactlyOnceFiles(f"{tmp_path}/feed")
    messages = feeds.unfiltered_messages(
        FileSource(f"{tmp_path}/landing").stream(spark), {}
    )
    feeds.publish(messages, sink, f"{tmp_path}/progress", CATCH_UP)
    with pytest.raises(ValueError, match="other progress"):
        feeds.publish(messages, sink, f"{tmp_path}/new-progress", CATCH_UP)


@pytest.mark.parametrize("history", [0, 1])
def test_from_end_start_position_persists_across_restarts(
    spark, log, tmp_path, history
):
    source = FileSource(f"{tmp_path}/landing")
    sink = ExactlyOnceFiles(f"{tmp_path}/feed")
    (tmp_path / "landing").mkdir()
    parts = split_by_offset(log, 3)
    for new_parts in (parts[:history], parts[history:2], parts[2:]):
        for part in new_parts:
            write_landing_file(part, tmp_path / "landing")
        stream = read_ordered_stream(
            spark, source.from_end(spark, f"{tmp_path}/progress/_start")
        )
        messages = stream.transform(feeds.unfiltered_messages, {})
        feeds.publish(messages, sink, f"{tmp_path}/progress", CATCH_UP)
    assert published_offsets(spark, sink) == sum(
        map(offsets, parts[history:]), Counter()
    )


def test_running_feed_ingests_new_files_until_stopped(spark, log, tmp_path):
    (tmp_path / "landing").mkdir()
    sink = ExactlyOnceFiles(f"{tmp_path}/feed")
    messages = feeds.unfiltered_messages(
        FileSource(f"{tmp_path}/landing").stream(spark), {}
    )
    args = (
        messages,
        sink,
        f"{tmp_path}/progress",
        Schedule(interval_seconds=1, restarts=0),
    )
    publisher_thread = threading.Thread(target=feeds.publish, args=args, daemon=True)
    publisher_thread.start()
    deadline = time.monotonic() + 120
    for batch_id, part in enumerate(split_by_offset(log, 2)):
        write_landing_file(part, tmp_path / "landing")
        while (
            not Path(batch_folder(sink.path, batch_id)).exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    query.stop()
    publisher_thread.join(60)
    assert not publisher_thread.is_alive()
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert sum(batch.numInputRows for batch in batches) == log.num_rows
    assert (
        sum(batch.observedMetrics["feed"].messages for batch in batches) == log.num_rows
    )
    assert published_offsets(spark, sink) == offsets(log)


def test_restart_does_not_republish_snapshot(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    for name in ("student_snapshot", "key_rules"):
        write_landing_file(read_table(awkward_dir, name), data_dir / f"{name}.parquet")
    for part in split_by_offset(read_table(awkward_dir, "student_changes"), 2):
        write_landing_file(part, data_dir / "student_changes.parquet")
        result = publishing.snapshot_then_follow(
            spark, str(data_dir), f"{tmp_path}/out"
        )
    assert_same_rows(
        result, run_sql(awkward_dir, load_statements()["snapshot_then_follow"])
    )


def test_typed_feed_resumes_after_stop(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    for name in ("capture_rules", "key_rules"):
        write_landing_file(read_table(awkward_dir, name), data_dir / f"{name}.parquet")
    for part_index in range(2):
        for name in TYPED_FEEDS:
            write_landing_file(
                split_by_offset(read_table(awkward_dir, name), 2)[part_index],
                data_dir / f"{name}.parquet",
            )
        result = publishing.publish_typed_feed(spark, str(data_dir), f"{tmp_path}/out")
    assert_same_rows(
        result, publishing.publish_typed_feed(spark, awkward_dir).toArrow()
    )


def test_typed_feed_propagates_new_column(spark, sample_dir):
    students = (
        Inputs(spark, sample_dir).table("student_changes").filter("after IS NOT NULL")
    )
    students_with_fee = students.withColumns(
        {
            side: F.col(side).withField("fee", F.expr("1.50BD"))
            for side in ("before", "after")
        }
    )
    messages = feeds.typed_records_to_messages(students_with_fee, {}, "topic")
    images = [
        brute_force.get_image(json.loads(row.value)) for row in messages.collect()
    ]
    assert {image["fee"] for image in images} == {"1.50"}


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_publishes_from_json_and_orc_sources(spark, tmp_path, file_format):
    payloads = [change("crm_student", "c", 1, None, {"id": 7}), None]
    make_change_log(spark, payloads).write.format(file_format).save(
        f"{tmp_path}/landing"
    )
    stream = FileSource(f"{tmp_path}/landing", format=file_format).stream(spark)
    sink = ExactlyOnceFiles(f"{tmp_path}/feed")
    messages = feeds.unfiltered_messages(
        stream, {"crm_student": KeyRule("student_", "id")}
    )
    feeds.publish(messages, sink, f"{tmp_path}/progress", CATCH_UP)
    rows = feeds.read_messages(spark, sink.path).orderBy("log_offset").collect()
    assert [row.value for row in rows] == [payloads[0], "null"]
    assert (rows[0].msg_key, rows[0].bucket) == ("student_7", 5)
