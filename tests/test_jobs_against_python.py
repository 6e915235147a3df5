"""Compare the render, rewrite and hash jobs with a pure-Python reference, record by record."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.erasure import erase_entities
from rowtide.operators.render import to_change_log, with_business_envelope
from rowtide.operators.rewrite import rewrite_envelopes
from rowtide.plans import envelopes, keys, publishing, tables
from rowtide.plans.inputs import TYPED_FEEDS, Inputs
from rowtide.plans.sql import load_statements, prepend_shared_terms
from rowtide.rules import DeclaredColumn
from tests import brute_force
from tests.brute_force import get_image, derive_key_and_kind, parse, text
from tests.helpers import column, make_df, read_rows, read_table, run_sql


def index_by_offset(df: DataFrame) -> dict[int, dict]:
    rows = [row.asDict(recursive=True) for row in df.collect()]
    rows_by_offset = {row.pop("log_offset"): row for row in rows}
    assert len(rows_by_offset) == len(rows)
    return rows_by_offset


def assert_rows(actual_df: DataFrame, expected: dict[int, dict]) -> None:
    rows = index_by_offset(actual_df)
    assert rows.keys() == expected.keys()
    for offset, row in rows.items():
        assert row == expected[offset]


def read_payloads(data_dir: str) -> dict[int, str | None]:
    return {
        row["log_offset"]: row["payload"] for row in read_rows(data_dir, "change_log")
    }


def key_rules(data_dir: str) -> dict:
    rows = read_rows(data_dir, "key_rules")
    return {row["table_name"]: (row["key_prefix"], row["key_field"]) for row in rows}


def read_decimal_scales(data_dir: str) -> dict:
    return {
        (row["table_name"], row["column_name"]): max(row["num_scale"] or 0, 0)
        for row in read_rows(data_dir, "column_catalog")
        if row["data_type"] == "decimal"
    }


def expected_published_payload(payload: str | None) -> str:
    return "null" if payload is None else payload


def read_order_images(data_dir: str) -> dict[int, dict]:
    images = {
        row["log_offset"]: get_image(row)
        for row in read_rows(data_dir, "order_changes")
    }
    return {offset: image for offset, image in images.items() if image is not None}


def test_rewrite_envelopes(spark, data_dir):
    rows = index_by_offset(envelopes.rewrite_envelopes(spark, data_dir))
    scales = read_decimal_scales(data_dir)
    for offset, payload in read_payloads(data_dir).items():
        row = rows.pop(offset)
        if (envelope := parse(payload)) is None:
            assert tuple(row.values()) == (
                None,
                None,
                0,
                expected_published_payload(payload),
            )
        else:
            value, decoded_count = brute_force.to_business_envelope(envelope, scales)
            assert parse(row.pop("value")) == value, payload
            assert tuple(row.values()) == (
                text(value, "op"),
                text(value, "table"),
                decoded_count,
            )
    assert not rows


def test_publish_business_feed(spark, data_dir):
    rows = index_by_offset(publishing.publish_business_feed(spark, data_dir))
    rules = key_rules(data_dir)
    scales = read_decimal_scales(data_dir)
    for captured_row in run_sql(
        data_dir, load_statements()["capture_filter"]
    ).to_pylist():
        row = rows.pop(captured_row["log_offset"])
        payload = captured_row["payload"]
        if (value := parse(payload)) is None:
            assert row.pop("value") == expected_published_payload(payload)
        else:
            value, _ = brute_force.to_business_envelope(value, scales)
            assert parse(row.pop("value")) == value
        key, kind = derive_key_and_kind(value, payload, rules)
        assert row == {
            "topic": "changes-main",
            "bucket": brute_force.bucket_for_key(key),
            "msg_key": key,
            "key_kind": kind,
            "amount": text(get_image(value or {}), "amount"),
        }
    assert not rows


def expected_typed_feed(data_dir: str) -> dict[int, dict]:
    rules, expected = key_rules(data_dir), {}
    for feed in TYPED_FEEDS:
        query = f"""
            SELECT log_offset FROM {feed}
            WHERE source.db IS NULL OR source.table IS NULL OR EXISTS (
                FROM capture_rules WHERE profile = 'main' AND db_name = source.db
                    AND regexp_full_match(source.db || '.' || source.table, table_pattern))"""
        captured_offsets = set(run_sql(data_dir, query)["log_offset"].to_pylist())
        table = read_table(data_dir, feed)
        for record in table.to_pylist():
            if record["log_offset"] in captured_offsets:
                value = brute_force.business_envelope(record, table.schema)
                key, kind = derive_key_and_kind(parse(value), value, rules)
                message = {
                    "feed": feed,
                    "msg_key": key,
                    "key_kind": kind,
                    "value": value,
                }
                expected[record["log_offset"]] = message
    return expected


def test_publish_typed_feed(spark, data_dir):
    assert_rows(
        publishing.publish_typed_feed(spark, data_dir), expected_typed_feed(data_dir)
    )


def test_monitor_live_feed(spark, awkward_dir, tmp_path):
    rows = index_by_offset(
        publishing.monitor_live_feed(spark, awkward_dir, str(tmp_path))
    )
    (totals,) = spark.read.parquet(f"{tmp_path}/audit/totals").collect()
    for name in ("size_bytes", "missing_source", "missing_image"):
        assert totals[name] == sum(row[name] for row in rows.values()) > 0
    for offset, message in expected_typed_feed(awkward_dir).items():
        row, value = rows.pop(offset), message.pop("value")
        assert parse(row.pop("line")) == {
            "key": message["msg_key"],
            "value": parse(value),
        }
        assert row == message | {
            "table_name": text(parse(value), "source", "table"),
            "size_bytes": len(value.encode()),
            "missing_source": "source" not in parse(value),
            "missing_image": get_image(parse(value)) is None,
            "tapped": value,
        }
    assert not rows


def group_changes_by_row(data_dir: str) -> dict[tuple, list[dict]]:
    query = "SELECT table_name, row_id, op, commit_ms, payload, source_order FROM row_changes"
    changes_by_row = defaultdict(list)
    for row in run_sql(
        data_dir, f"{prepend_shared_terms(query)} ORDER BY source_order"
    ).to_pylist():
        changes_by_row[row["table_name"], row["row_id"]].append(
            parse(row["payload"]) | row
        )
    return changes_by_row


def test_undo_changes_restores_point_in_time_state(spark, data_dir):
    def replay_changes(changes: list[dict]) -> dict | None:
        image = None
        for change in changes:
            image = None if change["op"] == "d" else get_image(change)
        return image

    as_of = datetime(2025, 3, 12, tzinfo=UTC)
    undo_by_row = {
        row[:2]: row for row in tables.undo_changes(spark, data_dir, as_of).collect()
    }
    assert {row.undo_op for row in undo_by_row.values()} == {"c", "u", "d"}
    for row_key, changes in group_changes_by_row(data_dir).items():
        timestamped = [change for change in changes if change["commit_ms"]]
        prior_changes = [
            change
            for change in timestamped
            if change["commit_ms"] < as_of.timestamp() * 1000
        ]
        expected = replay_changes(prior_changes)
        if timestamped and not prior_changes and timestamped[0]["op"] in "ud":
            expected = (
                timestamped[0].get("before")
                if isinstance(timestamped[0].get("before"), dict)
                else None
            )
        state = replay_changes(changes)
        if undo := undo_by_row.pop(row_key, None):
            assert (state is None, undo.image is None) == (
                undo.undo_op == "c",
                undo.undo_op == "d",
            )
            state = parse(undo.image)
        assert state == expected
    assert not undo_by_row


def test_erase_deleted_students(spark, data_dir, tmp_path):
    rules = key_rules(data_dir)
    match_counts = Counter()
    erased_keys = {
        derive_key_and_kind(changes[-1], None, rules)[0]
        for (table, _), changes in group_changes_by_row(data_dir).items()
        if table == "crm_student" and changes[-1]["op"] == "d"
    }
    rows = index_by_offset(
        tables.erase_deleted_students(spark, data_dir, f"{tmp_path}/once")
    )
    for offset, payload in read_payloads(data_dir).items():
        envelope = parse(payload)
        matches = {}
        removed_count = 0
        table = text(envelope, "source", "table")
        for side in ("before", "after") if table else ():
            image, key_fields = envelope.get(side), (
                "id",
                rules.get(table, ("", "id"))[1],
            )
            key = derive_key_and_kind(
                {"source": envelope["source"], "after": image}, None, rules
            )[0]
            if isinstance(image, dict) and key in erased_keys:
                matches[side] = key
                envelope[side] = {
                    name: image[name] for name in key_fields if name in image
                }
                removed_count += sum(
                    name not in key_fields and image[name] is not None for name in image
                )
        match_counts.update(set(matches.values()))
        row = rows.pop(offset)
        sides = "both" if len(matches) == 2 else next(iter(matches), "none")
        assert (row["sides"], row["removed"]) == (sides, removed_count)
        assert (
            parse(row["payload"]) == envelope if matches else row["payload"] == payload
        )
    assert match_counts and not rows
    assert dict(spark.read.parquet(f"{tmp_path}/once/hits").collect()) == match_counts
    corrupt_count = sum(
        p is not None and parse(p) is None for p in read_payloads(data_dir).values()
    )
    assert (
        json.loads((tmp_path / "once/totals.json").read_text())["unreadable"]
        == corrupt_count
    )

    erased_keys_df = make_df(spark, entity_key=sorted(erased_keys))
    first_pass_df = parse_envelopes(spark.read.parquet(f"{tmp_path}/once/log"))
    second_pass_df = erase_entities(
        first_pass_df, erased_keys_df, Inputs(spark, data_dir).key_rules
    )
    assert second_pass_df.filter("removed > 0").isEmpty()


def test_business_envelope(spark, data_dir):
    orders = read_table(data_dir, "order_changes")
    expected = {
        record["log_offset"]: {
            "value": brute_force.business_envelope(record, orders.schema)
        }
        for record in orders.to_pylist()
    }
    assert_rows(envelopes.business_envelope(spark, data_dir), expected)


def test_raw_envelope(spark, data_dir):
    orders = read_table(data_dir, "order_changes")
    expected = {
        record["log_offset"]: {"value": brute_force.raw_envelope(record, orders.schema)}
        for record in orders.to_pylist()
    }
    assert_rows(envelopes.raw_envelope(spark, data_dir), expected)


def test_change_source(spark, data_dir):
    expected = {}
    for feed in TYPED_FEEDS:
        table = read_table(data_dir, feed)
        for record in table.to_pylist():
            channel_parts = [text(record, "source", name) for name in ("db", "table")]
            row_id = text(get_image(record), "id")
            expected[record["log_offset"]] = {
                "channel": None if None in channel_parts else ".".join(channel_parts),
                "record_key": row_id and f'{{"id":{row_id}}}',
                "payload": brute_force.raw_envelope(record, table.schema),
            }
    assert_rows(envelopes.change_source(spark, data_dir).drop("captured_at"), expected)


def test_rewritten_raw_envelope_matches_business_envelope(spark, data_dir):
    changes_df = Inputs(spark, data_dir).table("student_changes")
    students_df = changes_df.filter("source.table = 'crm_student'")
    catalog = {"crm_student": [DeclaredColumn("budget", "decimal", 12, 2)]}
    rewritten_df = rewrite_envelopes(
        parse_envelopes(to_change_log([students_df])), catalog
    )
    rewritten_values, rendered_values = (
        list(map(parse, column(df.select("log_offset", "value"), "value")))
        for df in (rewritten_df, with_business_envelope(students_df))
    )
    assert rewritten_values == rendered_values


def test_normalize_values(spark, data_dir):
    normalized_df = envelopes.normalize_values(spark, data_dir)
    row_type = read_table(data_dir, "order_changes").schema.field("after").type
    expected = {
        offset: {
            name: value
            for name, value in brute_force.to_json_value(image, row_type).items()
            if name in normalized_df.columns
        }
        for offset, image in read_order_images(data_dir).items()
    }
    assert_rows(normalized_df, expected)


def test_decode_typed_decimals(spark, data_dir):
    def to_plain_string(number):
        return None if number is None else brute_force.plain(number)

    expected = {
        offset: {
            "amount": to_plain_string(image["amount"]),
            "fee_rate": to_plain_string(image["fee_rate"]),
            "credit": brute_force.decode_decimal_bytes(image["credit_bytes"], 18),
            "rebate": brute_force.normalize_decimal_text(image["rebate_text"]),
        }
        for offset, image in read_order_images(data_dir).items()
    }
    assert_rows(envelopes.decode_typed_decimals(spark, data_dir), expected)


def test_topic_records(spark, data_dir):
    rules, expected = key_rules(data_dir), {}
    for offset, payload in read_payloads(data_dir).items():
        key = derive_key_and_kind(parse(payload), payload, rules)[0].encode()
        expected[offset] = {
            "topic": "changes-main",
            "partition_no": brute_force.murmur2(key) % 12,
            "key_bytes": key,
            "value_bytes": expected_published_payload(payload).encode(),
        }
    assert_rows(envelopes.topic_records(spark, data_dir), expected)


def test_debug_view(spark, data_dir):
    rows = index_by_offset(envelopes.debug_view(spark, data_dir))
    rules = key_rules(data_dir)
    for offset, payload in read_payloads(data_dir).items():
        row, envelope = rows.pop(offset), parse(payload)
        key, _ = derive_key_and_kind(envelope, payload, rules)
        value = expected_published_payload(payload) if envelope is None else envelope
        assert (row["msg_key"], row["nested"]) == (key, envelope is not None)
        assert parse(row["line"]) == {"key": key, "value": value}
        assert "\n" not in row["line"]
    assert not rows


def test_partition_growth(spark, data_dir):
    query = prepend_shared_terms(
        "SELECT msg_key, size_bytes FROM routed WHERE profile = 'main'"
    )
    message_counts = defaultdict(Counter)
    total_bytes = Counter()
    for row in run_sql(data_dir, query).to_pylist():
        key_hash = brute_force.murmur2(row["msg_key"].encode())
        message_counts[key_hash % 12, key_hash % 16][row["msg_key"]] += 1
        total_bytes[key_hash % 12, key_hash % 16] += row["size_bytes"]
    assert sorted(
        map(tuple, keys.partition_growth(spark, data_dir).collect())
    ) == sorted(
        (
            old,
            new,
            len(counts_by_key),
            counts_by_key.total(),
            total_bytes[old, new],
            old != new,
        )
        for (old, new), counts_by_key in message_counts.items()
    )


def test_event_audit_totals_match_output_rows(spark, awkward_dir, tmp_path):
    rows = envelopes.event_audit(spark, awkward_dir, str(tmp_path)).collect()
    metric_columns = ("size_bytes", "missing_source", "missing_image", "failed")
    assert json.loads((tmp_path / "totals.json").read_text()) == {
        "records": len(rows),
        **{name: sum(row[name] for row in rows) for name in metric_columns},
    }
