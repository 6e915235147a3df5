"""Tests for feeds with unevenly paced inputs, schema evolution and embedded schemas."""

import json
from collections import Counter
from decimal import Decimal

import pyarrow as pa

from rowtide.operators import self_described
from rowtide.operators.self_described import DECIMAL_LOGICAL_NAME
from rowtide.plans import publishing
from rowtide.plans.inputs import TYPED_FEEDS
from rowtide.streaming.feeds import self_described_messages
from rowtide.streaming.runner import CATCH_UP
from tests import brute_force
from tests.awkward_data import START, struct, typed_record_type
from tests.helpers import (
    change,
    column,
    split_by_offset,
    write_landing_file,
    make_change_log,
    read_table,
)
from tests.test_jobs_against_python import assert_rows, expected_typed_feed


def prepare_data_with_rules(awkward_dir: str, data_dir):
    for name in ("capture_rules", "key_rules"):
        write_landing_file(read_table(awkward_dir, name), data_dir / f"{name}.parquet")
    return data_dir


def expected_in_global_order(messages: dict[int, dict]) -> dict[int, dict]:
    key_counts, expected = Counter(), {}
    for offset, message in sorted(messages.items()):
        key = message["msg_key"]
        key_counts[key] += 1
        position = {
            "bucket": brute_force.bucket_for_key(key),
            "key_seq": key_counts[key],
        }
        expected[offset] = {"feed": message["feed"], "msg_key": key} | position
    return expected


def test_fast_stream_waits_for_slow_streams_across_restarts(
    spark, awkward_dir, tmp_path
):
    data_dir = prepare_data_with_rules(awkward_dir, tmp_path / "data")
    expected = expected_in_global_order(expected_typed_feed(awkward_dir))
    pending_parts = {
        name: split_by_offset(read_table(awkward_dir, name), 3) for name in TYPED_FEEDS
    }
    max_offsets = {}

    def write_parts_and_merge(complete: bool, **part_counts: int):
        for name, count in part_counts.items():
            for _ in range(count):
                write_landing_file(
                    part := pending_parts[name].pop(0), data_dir / f"{name}.parquet"
                )
                max_offsets[name] = max(part["log_offset"].to_pylist())
        output_dir = f"{tmp_path}/out"
        return publishing.merge_streams_in_order(
            spark, str(data_dir), output_dir, complete=complete
        )

    (data_dir / "student_changes.parquet").mkdir()
    assert write_parts_and_merge(False, follow_changes=3, order_changes=2).isEmpty()
    published = write_parts_and_merge(False, student_changes=1)
    assert_rows(
        published,
        {n: row for n, row in expected.items() if n <= min(max_offsets.values())},
    )
    assert_rows(
        write_parts_and_merge(True, student_changes=2, order_changes=1), expected
    )


def test_empty_table_does_not_block_final_merge(spark, awkward_dir, tmp_path):
    data_dir = prepare_data_with_rules(awkward_dir, tmp_path)
    for name in TYPED_FEEDS:
        table = read_table(awkward_dir, name)
        write_landing_file(
            table[: 50 * (name == "order_changes")], data_dir / f"{name}.parquet"
        )
    expected = expected_in_global_order(expected_typed_feed(str(data_dir)))
    assert expected
    assert_rows(publishing.merge_streams_in_order(spark, str(data_dir)), expected)


def test_running_job_publishes_each_file_with_its_own_schema(
    spark, awkward_dir, tmp_path
):
    data_dir = prepare_data_with_rules(awkward_dir, tmp_path)

    def write_change(offset: int, **fields: pa.DataType) -> None:
        image = {"id": 7, "mobile": "m", "budget": Decimal("12.5")}
        record = {
            "log_offset": offset,
            "source": {"table": "crm_student"},
            "after": image,
        }
        rows = pa.array([record], typed_record_type(struct(id=pa.int64(), **fields)))
        write_landing_file(
            pa.Table.from_struct_array(rows), data_dir / "student_changes.parquet"
        )

    def catch_up_then_change_schema(catch_up) -> None:
        catch_up()
        write_change(3, budget=pa.decimal128(14, 4))

    write_change(1, mobile=pa.string())
    write_change(2, mobile=pa.string(), budget=pa.decimal128(12, 2))
    schedule = CATCH_UP.following(catch_up_then_change_schema)
    published = publishing.publish_across_schema_changes(
        spark, str(data_dir), schedule=schedule
    )
    assert sorted(published.drop("value").collect()) == [
        (1, "student_7", None, "m"),
        (2, "student_7", "12.50", "m"),
        (3, "student_7", "12.5000", None),
    ]


def test_preserves_per_partition_order_with_overlapping_offsets(
    spark, awkward_dir, tmp_path
):
    data_dir = prepare_data_with_rules(awkward_dir, tmp_path)
    value = change("crm_student", "u", 1, None, {"id": 7})
    record_type = struct(
        topic=pa.string(), partition=pa.int32(), offset=pa.int64(), value=pa.binary()
    )
    batches = [
        [("a", 0, 1), ("a", 0, 0), ("a", 0, 2), ("a", 1, 0)],
        [("a", 1, 1), ("A", 0, 0), ("a", 0, 3)],
    ]
    for positions in batches:
        rows = pa.array(
            [(*position, value.encode()) for position in positions], record_type
        )
        table = pa.Table.from_struct_array(rows).append_column(
            "timestamp", [[START] * len(rows)]
        )
        write_landing_file(table, data_dir / "broker_records.parquet")
        published = publishing.ingest_topic_partitions(
            spark, str(data_dir), f"{tmp_path}/out"
        )
    assert sorted(published.collect()) == sorted(
        (*position, "student_7", position[2] + 1, value)
        for positions in batches
        for position in positions
    )


def wrap_with_schema(payload: str, **field_schemas: dict) -> str:
    fields = [schema | {"field": name} for name, schema in field_schemas.items()]
    schema = {
        "type": "struct",
        "fields": [{"field": "after", "type": "struct", "fields": fields}],
    }
    return f'{{"payload":{payload}, "schema":{json.dumps(schema)}}}'


def decimal_field_schema(scale) -> dict:
    return {
        "type": "bytes",
        "name": DECIMAL_LOGICAL_NAME,
        "parameters": {"scale": scale},
    }


def test_decodes_each_record_with_its_embedded_schema(spark, monkeypatch):
    monkeypatch.setattr(self_described, "_SCHEMAS_PER_PASS", 3)
    order = '{"op":"c","source":{"table":"t"},"after":{"id":"BOI="},"transaction":1}'
    rewritten = '{"op":"c","source":{"table":"t"},"after":{"id":"%s"},"table":"t"}'
    nested = wrap_with_schema(
        '{"op":null,"after":{"z":["+x4=",null,"",1234],"a":{"2":"AIA=","1":null},"e":"","n":1.50}}',
        z={"type": "array", "items": decimal_field_schema("2")},
        a={
            "type": "map",
            "keys": {"type": "int32"},
            "values": decimal_field_schema("1"),
        },
        e=decimal_field_schema("2"),
        n={"type": "double"},
    )
    decoded = '{"op":"unknown","after":{"z":["-12.50",null,null,1234],"a":{"2":"12.8"},"n":1.50}}'
    # The malformed schemas and payloads are synthetic.
    expected_by_payload = {
        wrap_with_schema(order, id=decimal_field_schema("2")): rewritten % "12.50",
        wrap_with_schema(order, id=decimal_field_schema("4")): rewritten % "0.1250",
        nested: decoded,
        order: rewritten % "BOI=",
        wrap_with_schema(order, id={"type": "bytes"}): rewritten % "BOI=",
        wrap_with_schema(
            order, id={"type": "array", "items": decimal_field_schema("2")}
        ): rewritten
        % "BOI=",
        wrap_with_schema(order, id=decimal_field_schema("two")): rewritten % "BOI=",
        wrap_with_schema(order, id=decimal_field_schema(10**9)): rewritten % "BOI=",
        wrap_with_schema(
            order, id=decimal_field_schema("2"), ID=decimal_field_schema("2")
        ): rewritten
        % "BOI=",
        f'{{"schema":null,"payload":{order}}}': rewritten % "BOI=",
        f'{{"schema":[1],"payload":{order}}}': rewritten % "BOI=",
        nested[:-20]: nested[:-20],
        "": "",
        None: "null",
    }
    messages = self_described_messages(
        make_change_log(spark, list(expected_by_payload)), {}
    ).cache()
    assert column(messages, "value") == list(expected_by_payload.values())
    assert column(messages, "msg_key")[:2] == ["t_12.50", "t_0.1250"]
