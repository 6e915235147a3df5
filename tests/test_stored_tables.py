"""Tests for versioned tables, the daily archive, and the side outputs written by jobs."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rowtide.operators.changes import validate_log
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.history import compact_log
from rowtide.plans import audits, keys, tables
from rowtide.plans.inputs import Inputs
from rowtide.plans.sql import load_statements
from rowtide.rules import CaptureRule, DeclaredColumn, Profile
from rowtide.sinks.archive import DailyArchive
from rowtide.sinks.tables import UpsertTable
from rowtide.sinks.typed_tables import write_typed_tables
from rowtide.sources.text_dumps import ingest_text_dumps
from rowtide.storage import materialize
from rowtide.streaming.replicas import BatchReplica
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    change,
    column,
    failing_move,
    make_df,
    make_change_log,
    physical_plan,
    read_rows,
    run_sql,
)


def test_upsert_table_returns_full_snapshot_for_every_version(spark, tmp_path):
    rng = random.Random(0)
    table = UpsertTable(str(tmp_path), ("key",), max_layers=3)
    snapshots = [{}]
    for version in range(8):
        updates = {
            key: rng.choice([version, None]) for key in rng.sample([None, *range(8)], 3)
        }
        table.commit(
            spark.createDataFrame(list(updates.items()), "key INT, value INT"), version
        )
        snapshots.append(snapshots[-1] | updates)
    for version, snapshot in enumerate(snapshots[1:]):
        assert sorted(
            table.read(spark, version).collect(), key=lambda row: str(row[0])
        ) == sorted(snapshot.items(), key=lambda row: str(row[0]))
    active_files = {
        file for version in (6, 7) for file in table.read(spark, version).inputFiles()
    }
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) <= 3
    assert table.superseded(spark)
    assert not any(
        f"{folder}/" in file
        for folder in table.superseded(spark)
        for file in active_files
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    table = UpsertTable(str(tmp_path), ("id",))
    table.commit(spark.range(200_000).withColumn("value", F.xxhash64("id")), 0)
    for version in range(1, 41):
        batch_df = spark.range(version, version + 2, numPartitions=1)
        table.commit(batch_df.withColumn("value", F.lit(2**40)), version)
    files = set(tmp_path.rglob("*.parquet")) - set(tmp_path.glob("table_version=0/*"))
    assert sum(pq.read_metadata(file).num_rows for file in files) < 400
    matches = table.read(spark, only=make_df(spark, id=[41, 150_000, None]))
    assert {row.id: row.value == 2**40 for row in matches.collect()} == {
        41: True,
        150_000: False,
    }
    assert "GreaterThanOrEqual(id,150000)" in physical_plan(matches)


def test_replica_merge_handles_duplicate_failed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    replica = BatchReplica(str(tmp_path), "crm", "crm_student")
    records = inputs.table("student_changes")
    earlier_df = records.filter("log_offset < 900")
    later_df = records.filter("log_offset >= 900")
    replica.start_from(inputs.table("student_snapshot"))
    for batch_df in (later_df, earlier_df, earlier_df):
        replica.merge(batch_df)
    with pytest.raises(SparkRuntimeException, match="lost a disk"):
        replica.merge(
            later_df.withColumn("op", F.raise_error("lost a disk").cast("string"))
        )
    current_df = (
        replica.read(spark).filter("NOT is_deleted").select("image.*", "last_offset")
    )
    assert_same_rows(
        current_df, run_sql(awkward_dir, load_statements()["merge_into_snapshot"])
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_profile(pattern: str) -> Profile:
        return Profile("p", "topic", (CaptureRule("crm", pattern),))

    def read_archived_rows() -> list[tuple]:
        return sorted(
            (row.day.day, row.table_name) for row in archive.read(spark).collect()
        )

    payloads = [change(table, "c", 1, None, {"id": 1}) for table in "ababab"]
    log = make_change_log(spark, payloads, timedelta(hours=12))
    archive = DailyArchive(str(tmp_path))
    assert read_archived_rows() == []
    archive.backfill(log, make_profile(".*"), {}, date(2025, 3, 3), date(2025, 3, 5))
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("day=*-03/table=*/*.parquet")
    }
    assert len(mtimes) == 2

    # The first rerun fails after moving the old partition out but before moving the new one in.
    with failing_move(after=2):
        archive.backfill(
            log, make_profile(r"crm\.a"), {}, date(2025, 3, 4), date(2025, 3, 4)
        )
    assert read_archived_rows() == [(3, "a"), (3, "b"), (4, "a"), (5, "a"), (5, "b")]
    archive.backfill(
        log, make_profile("nothing"), {}, date(2025, 3, 5), date(2025, 3, 9)
    )
    assert read_archived_rows() == [(3, "a"), (3, "b"), (4, "a")]
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == pq.read_table(tmp_path).num_rows
        == 3
    )
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}


def test_key_replay_reads_only_matching_files_and_files_newer_than_index(
    spark, tmp_path
):
    payloads = [change("ab"[n % 2], "u", n, None, {"id": n % 140}) for n in range(280)]
    log = make_change_log(spark, payloads, timedelta(hours=1))
    archive = DailyArchive(str(tmp_path))
    all_tables_profile = Profile("p", "topic", (CaptureRule("crm", ".*"),))
    archive.backfill(log, all_tables_profile, {}, date(2025, 3, 3), date(2025, 3, 30))
    index = materialize(archive.index(spark))
    key_df = make_df(spark, msg_key=["b_7"])
    assert (
        len(archive.files_holding(index, key_df))
        == 2
        < 20
        < len(archive.read(spark).inputFiles())
    )

    archive.backfill(log, all_tables_profile, {}, date(2025, 3, 3), date(2025, 3, 3))
    assert len(archive.files_holding(index, key_df)) == 3
    replayed_df = archive.replay(index, key_df).select("key_seq", "log_offset")
    assert sorted(replayed_df.collect()) == [(1, 7), (2, 147)]
    assert archive.replay(index, key_df.limit(0)).isEmpty()


def test_write_typed_tables_is_lossless(spark, tmp_path):
    large_decimal = Decimal("1" * 60 + ".25")
    columns = [
        DeclaredColumn("id", "integer"),
        DeclaredColumn("amount", "decimal", 12, 2),
        DeclaredColumn("refund", "decimal", 12, 2),
        DeclaredColumn("credit", "decimal", 65, 2),
        DeclaredColumn("op", "boolean"),
        DeclaredColumn("due", "date"),
        DeclaredColumn("seen", "datetime"),
    ]
    image = {
        "id": 2**64 - 1,
        "amount": "+x4=",
        "refund": brute_force.packed(large_decimal),
        "credit": brute_force.packed(large_decimal),
        "op": "maybe",
        "due": -1,
        "seen": 253402300799999,
        "campus": "north",
    }
    records = [
        change("sale", "c", 4, None, image),
        change("new", "c", 5, None, {"id": 1}),
    ]
    validated_df = validate_log(parse_envelopes(make_change_log(spark, records)), "crm")
    row = write_typed_tables(validated_df, {"sale": columns}, str(tmp_path))[
        "sale"
    ].first()
    assert (row.op, row.file_no, row.pos, row.row_no, row.log_offset) == (
        "c",
        1,
        4,
        0,
        0,
    )
    assert row.image.asDict() == {
        "id": Decimal(2**64 - 1),
        "amount": Decimal("-12.50"),
        "refund": None,
        "credit": str(large_decimal),
        "op": None,
        "due": date(1969, 12, 31),
        "seen": datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    assert (row.undeclared, row.rejected) == ({"campus": "north"}, {"op": "maybe"})
    assert row.oversized == {"refund": str(large_decimal)}
    assert spark.read.parquet(f"{tmp_path}/undeclared").first().table_name == "new"


def read_stored_payloads(spark, *folders: str) -> list[tuple]:
    rows = (row for folder in folders for row in spark.read.parquet(folder).collect())
    return sorted((row.log_offset, row.payload) for row in rows)


@pytest.fixture
def payloads(awkward_dir) -> dict:
    return {
        row["log_offset"]: row["payload"]
        for row in read_rows(awkward_dir, "change_log")
    }


def test_union_of_accepted_and_quarantined_records_equals_input(
    spark, awkward_dir, payloads, tmp_path
):
    tables.quarantine_bad_records(spark, awkward_dir, str(tmp_path))
    folders = (
        f"{tmp_path}/records/status={status}" for status in ("accepted", "quarantined")
    )
    assert read_stored_payloads(spark, *folders) == sorted(payloads.items())


def test_deduplicated_log_keeps_payload_of_first_occurrence(
    spark, awkward_dir, payloads, tmp_path
):
    retained_offsets = column(
        tables.drop_replays(spark, awkward_dir, str(tmp_path)), "log_offset"
    )
    assert read_stored_payloads(spark, f"{tmp_path}/log") == sorted(
        (n, payloads[n]) for n in retained_offsets
    )


def test_lost_records_are_staged_for_redelivery(spark, awkward_dir, payloads, tmp_path):
    findings = audits.reconcile_deliveries(spark, awkward_dir, str(tmp_path)).collect()
    lost_offsets = [row.log_offset for row in findings if row.finding == "lost"]
    assert read_stored_payloads(spark, f"{tmp_path}/resend") == sorted(
        (n, payloads[n]) for n in lost_offsets
    )


def test_retractions_include_before_image(spark, awkward_dir, payloads, tmp_path):
    assert keys.moved_keys(spark, awkward_dir, str(tmp_path)).count() > 0
    for row in spark.read.parquet(f"{tmp_path}/retractions").collect():
        message = json.loads(row.value)
        assert message["op"] == "d"
        assert message["before"] == json.loads(payloads[row.log_offset])["before"]


def test_rekeyed_feed_preserves_per_key_order(spark, awkward_dir, payloads, tmp_path):
    keys.rekey_history(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, load_statements()["rekey_history"]).to_pylist()
    key_seq_by_offset = {row["log_offset"]: row["key_seq"] for row in expected}
    counts_by_key = {}
    for file in sorted(tmp_path.glob("feed/bucket=*/*.parquet")):
        for row in pq.ParquetFile(file).read().to_pylist():
            counts_by_key[row["msg_key"]] = counts_by_key.get(row["msg_key"], 0) + 1
            assert key_seq_by_offset[row["log_offset"]] == counts_by_key[row["msg_key"]]
            assert row["payload"] == payloads[row["log_offset"]]
    assert counts_by_key["student_1"] > 50


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compact_log(Inputs(spark, awkward_dir).table("change_log")).drop(
        "superseded"
    )
    assert_same_rows(
        compact_log(compacted_df).drop("superseded"), compacted_df.toArrow()
    )


def test_text_dumps_are_ordered_by_binlog_position(spark, tmp_path):
    earlier = change("a", "c", 9, None, {"id": 1}).replace("bin.000001", "bin.999999")
    later = change("a", "u", 1, None, {"id": 1}).replace("bin.000001", "bin.1000000")
    # The non-JSON line is synthetic test data.
    lines = [later, "坏数据", earlier, "{}", earlier, " " + later, "{}"]
    make_df(spark, line=lines).repartition(3).write.text(
        f"{tmp_path}/in", compression="gzip"
    )
    ordered_df = ingest_text_dumps(spark, f"{tmp_path}/in", {}, f"{tmp_path}/side")
    assert sorted(
        ordered_df.select("msg_key", "key_seq", "copies", "line").collect()
    ) == [
        ("a_1", 1, 2, earlier),
        ("a_1", 2, 1, " " + later),
        ("a_1", 3, 1, later),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/side").collect()) == [
        ("{}", 2),
        ("坏数据", 1),
    ]


def test_byte_order_mark_is_stripped_from_every_line(spark, tmp_path):
    line = change("a", "c", 9, None, {"id": 1})
    (tmp_path / "dump.txt").write_text(
        f"\ufeff{line}\n{line}\n\ufeff{line}\n", encoding="utf-8"
    )
    ordered_df = ingest_text_dumps(
        spark, f"{tmp_path}/dump.txt", {}, f"{tmp_path}/side"
    )
    assert ordered_df.select("copies", "line").collect() == [(3, line)]
