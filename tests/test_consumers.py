"""Tests for streaming consumer output between micro-batches."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa

from rowtide.plans import consumers
from rowtide.plans.sql import prepend_shared_terms
from rowtide.sources.files import FileSource
from rowtide.streaming import replicas
from rowtide.streaming.health import ErrorAlerts, SilentChannels
from rowtide.streaming.runner import CATCH_UP
from tests.awkward_data import LOG, START
from tests.helpers import (
    assert_same_rows,
    change,
    write_landing_file,
    read_table,
    run_sql,
)


def write_landing_records(
    landing_dir: Path, first_offset: int, *records: tuple[int, str, str]
) -> None:
    """Write (capture minute, channel, payload) records to a landing file."""
    rows = [
        (
            first_offset + index,
            START + timedelta(minutes=minute),
            channel,
            None,
            payload,
        )
        for index, (minute, channel, payload) in enumerate(records)
    ]
    write_landing_file(pa.Table.from_struct_array(pa.array(rows, LOG)), landing_dir)


def test_silent_channel_is_reported_until_it_resumes(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = SilentChannels(f"{tmp_path}/job")
    write_landing_records(
        landing_dir, 0, (0, "orders", "{}"), (1, "follows", "{}"), (46, None, "{}")
    )
    stream = FileSource(str(landing_dir)).stream(spark)
    job.run(stream, CATCH_UP)
    assert [row.channel for row in job.read_open(spark).collect()] == ["orders"]

    write_landing_records(landing_dir, 3, (47, "orders", "{}"))
    job.run(stream, CATCH_UP)
    assert [row.channel for row in job.read_open(spark).collect()] == ["follows"]
    assert job.read(spark).filter("resumed_at IS NOT NULL").first().channel == "orders"


def test_alert_clears_when_window_error_rate_recovers(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = ErrorAlerts(f"{tmp_path}/job")
    write_landing_records(landing_dir, 0, (0, "a", "not json"), *[(0, "a", "{}")] * 9)
    stream = FileSource(str(landing_dir)).stream(spark)
    job.run(stream, CATCH_UP)
    assert [row.error_share for row in job.read(spark).collect()] == [0.1] * 4

    write_landing_records(landing_dir, 10, (1, "a", "{}"))
    job.run(stream, CATCH_UP)
    assert job.read(spark).isEmpty()


def test_each_backlog_batch_emits_only_updated_keys(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    write_landing_file(
        read_table(awkward_dir, "key_rules"), data_dir / "key_rules.parquet"
    )
    for offset, ids in ((0, [1, 2]), (2, [2])):
        payloads = (change("crm_student", "u", offset, None, {"id": n}) for n in ids)
        write_landing_records(
            data_dir / "change_log.parquet",
            offset,
            *((0, "a", payload) for payload in payloads),
        )
    state = consumers.stream_entity_state(
        spark, str(data_dir), f"{tmp_path}/out", batch_bytes=1
    )
    emitted = spark.read.parquet(f"{tmp_path}/out/summaries/table_version=1")
    assert [(row.entity_key, row.changes) for row in emitted.collect()] == [
        ("student_2", 2)
    ]
    assert state.count() == 2


def test_replica_quarantines_all_unusable_records(spark, awkward_dir, tmp_path):
    consumers.stream_upsert_replica(spark, awkward_dir, str(tmp_path))
    quarantined = replicas.StreamingReplica(
        str(tmp_path), "crm", "crm_follow"
    ).read_unusable(spark)
    statement = prepend_shared_terms(
        "SELECT log_offset FROM follow_changes ANTI JOIN typed_change_records USING (log_offset)"
    )
    assert_same_rows(quarantined.select("log_offset"), run_sql(awkward_dir, statement))
