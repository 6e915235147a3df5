"""Tests for envelope parsing, key derivation and rewriting. Malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators.capture import filter_captured, route_records
from rowtide.operators.envelopes import extract_image_json, parse_envelopes
from rowtide.operators.keys import with_business_key
from rowtide.operators.monitors import format_debug_line, sample_by_key
from rowtide.operators.rewrite import rewrite_envelopes
from rowtide.rules import CaptureRule, DeclaredColumn, KeyRule, Profile
from tests import brute_force
from tests.helpers import change, column, make_change_log

RULES = {
    "crm_student": KeyRule("student_", "id"),
    "crm_follow": KeyRule("student_", "student_id"),
    "crm_order": KeyRule("order_", "trade_no"),
}
CATALOG = {"crm_order": [DeclaredColumn("amount", "decimal", 12, 2)]}

STUDENT = '"source":{"table":"crm_student"}'
FOLLOW = '"source":{"table":"crm_follow"}'
EXPECTED_KEYS_BY_KIND = {
    "rule": {
        f'{{{STUDENT},"after":{{"id":7}}}}': "student_7",
        f'{{{FOLLOW},"after":{{"id":1,"student_id":"7"}}}}': "student_7",
        f'{{{FOLLOW},"before":{{"student_id":7}},"after":null}}': "student_7",
        f'{{{FOLLOW},"before":{{"student_id":7}},"after":{{"student_id":8}}}}': "student_8",
        f'{{{STUDENT},"before":{{"id":7}},"after":{{}}}}': "student_null",
        f'{{{STUDENT},"after":{{"id":18446744073709551615}}}}': "student_18446744073709551615",
        f'{{{STUDENT},"after":{{"id":1.50}}}}': "student_1.50",
        f'{{{STUDENT},"after":{{"id":1e400}}}}': "student_1e400",
        f'{{{STUDENT},"after":{{"id":-0}}}}': "student_-0",
        f'{{{STUDENT},"after":{{"id":7}},"before":5}}': "student_7",
        '{"source":{"table":"crm_order"},"after":{"id":1,"trade_no":"T-001"}}': "order_T-001",
    },
    "default": {
        '{"source":{"table":"audit_log"},"after":{"id":3}}': "audit_log_3",
        '{"source":{"table":"CRM_STUDENT"},"after":{"id":7}}': "CRM_STUDENT_7",
        '{"source":{"table":1.10},"after":{"id":3}}': "1.10_3",
        '{"table":"crm_student","after":{"id":7}}': "unknown_table_7",
        '{"source":{"table":""},"after":{"ID":7}}': "unknown_table_null",
    },
    "position": {
        '{"op":"u","ts_ms":100,"source":{"file":"b.000001","pos":4,"row":0,"ts_ms":99}}': (
            "unknown-100-b.000001-4-0-u"
        ),
        '{"op":2.0,"source":{"file":7.10,"pos":1.50,"row":1e3}}': "unknown-0-7.10-1.50-1e3-2.0",
        '{"ts_ms":0,"source":{"ts_ms":99}}': "unknown-99-null-null-null-null",
        '{"source":{"file":"","pos":0}}': "unknown-0--0-null-null",
    },
    "content": {
        '{"source":{"file":""}}': "unknown-fa7d5fae17a9bb3d",
        '{"op":"u"}': "unknown-b3b4fb8ab2d18b98",
        "{}": "unknown-44136fa355b3678a",
    },
    "error": {
        '{"ts_ms":"abc"}': "error-a3fb828735dacc7c",
        "null": "error-74234e98afe7498f",
        None: "error-74234e98afe7498f",
        "": "error-e3b0c44298fc1c14",
        '{"op":"c"': "error-64f2034d8247f459",
        "[1,2]": "error-49a64717d5d4cb19",
        "坏数据": "error-d076bb369d45c2f4",
        '{"after":5}': "error-8218af542eab2ebc",
    },
}


def parse_payloads(spark, payloads):
    return parse_envelopes(make_change_log(spark, list(payloads)))


@pytest.mark.parametrize("kind", EXPECTED_KEYS_BY_KIND)
def test_derives_business_key_for_each_kind(spark, kind):
    keyed = with_business_key(parse_payloads(spark, EXPECTED_KEYS_BY_KIND[kind]), RULES)
    assert column(keyed, "msg_key") == list(EXPECTED_KEYS_BY_KIND[kind].values())
    assert set(column(keyed, "key_kind")) == {kind}


def test_json_encoded_string_is_not_parsed_as_object(spark):
    payloads = [
        json.dumps({"after": '{"id":7}'}),
        json.dumps({"source": "{}", "after": {"id": 7}}),
    ]
    assert (
        column(with_business_key(parse_payloads(spark, payloads), RULES), "key_kind")
        == ["error"] * 2
    )


def test_truncated_payload_is_not_parsed_as_envelope(spark):
    payload = change(
        "crm_order", "u", 4, {"id": 1, "tags": [1.5, {}]}, {"id": 1, "note": 'a"}}'}
    )
    records = parse_payloads(
        spark, (payload[:length] for length in range(len(payload)))
    )
    parsed_fields = records.select(
        "is_envelope", "op", "source", "image_side", F.to_json("before")
    )
    assert set(map(tuple, parsed_fields.collect())) == {(False, None, None, None, None)}


def test_preserves_numeric_literals(spark):
    image = '{"id":1,"a":1.50,"b":0.12345678901234567890123,"c":[1E3,{"d":-0.0}],"e":"2.50"}'
    records = parse_payloads(spark, [f'{{"after":{image}}}']).withColumn(
        "json", extract_image_json(F.lit("after"))
    )
    row = records.first()
    assert row.json == image
    assert row.image == {
        name: brute_force.text(value)
        for name, value in brute_force.parse(image).items()
    }


def test_rewrite_is_independent_of_json_formatting(spark):
    before = {"amount": "BOI=", "n": None}
    after = {"n": None, "amount": "BOI="}
    base_payload = change("crm_order", "u", 4, before, after)
    payloads = [
        base_payload,
        base_payload.replace("=", "\\u003d", 1),
        base_payload.replace('"amount"', '"\\u0061mount"', 1),
        base_payload.replace('"n":null', '"n" : null'),
        base_payload.replace('"n":null', '"n":null '),
        base_payload.replace('"n":null', '"n\\\\":null'),
        base_payload.replace('"n":null', '"n":1.10,"wide":' + "9" * 1200),
        base_payload.replace('"n":null', '"n":{"amount":"BOI=","gone":null}'),
        base_payload.replace('"n":null', '"n":"},\\"after\\":{"'),
        base_payload.replace('"n":null', '"x,\\"amount":"BOI="'),
        base_payload.replace('"db":"crm"', '"db":5'),
        base_payload.replace(',"op"', ',"transaction":{"id":"a:1"},"op"').replace(
            "2}", '2,"ts_us":2000}'
        ),
        change("crm_order", "c", 4, None, {"n": None}),
        change("crm_order", "d", 4, {}, None),
    ]
    values = column(
        rewrite_envelopes(parse_payloads(spark, payloads), CATALOG), "value"
    )
    for payload, value in zip(payloads, values, strict=True):
        expected, _ = brute_force.to_business_envelope(
            brute_force.parse(payload), {("crm_order", "amount"): 2}
        )
        assert brute_force.parse(value) == expected, payload


def test_preserves_edge_case_literals_and_derives_key_from_rewritten_value(spark):
    ids = [
        '"\ufdd0\ufdd17"',
        r'"\uFDD0\ufdd17"',
        r'"\\ufdd0\ufdd0\ufdd2"',
        "-0",
        "[-0,1.0]",
    ]
    ids += ['{"a":null}', r'"{\"a\":null}"', '[{"a":null,"b":1.50},null]']
    payloads = [
        f'{{"after":{{"id":{literal}{suffix}}}}}'
        for literal in ids
        for suffix in ("", ',"n":1.0')
    ]
    messages = with_business_key(
        rewrite_envelopes(parse_payloads(spark, payloads), {}), {}
    )
    line_col = format_debug_line(F.lit("k"), F.col("payload"), F.col("is_envelope"))
    rows = messages.select("payload", "value", "msg_key", line_col).collect()
    for payload, value, key, debug_line in rows:
        expected, _ = brute_force.to_business_envelope(brute_force.parse(payload), {})
        assert brute_force.parse(value) == expected
        assert key == brute_force.derive_key_and_kind(expected, payload, {})[0]
        assert brute_force.parse(debug_line)["value"] == brute_force.parse(payload)


def mutate_payload(rng: random.Random, payload: str) -> str:
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(len(payload))
        fragment = rng.choice([*'{}[]",:\\ .e1x', "", "", "null", '"z":null,', ".50"])
        payload = (
            payload[:index] + fragment + payload[index + rng.choice([0, 0, 1, 9]) :]
        )
    return payload


def is_ambiguous(payload: str) -> bool:
    """Return whether the JSON has trailing text or duplicate keys, on which parsers disagree."""
    objects = []
    try:
        _, end = json.JSONDecoder(object_pairs_hook=objects.append).raw_decode(
            payload.strip()
        )
    except ValueError:
        return False
    return end < len(payload.strip()) or any(
        len(dict(pairs)) < len(pairs) for pairs in objects
    )


def test_fuzzed_payload_keys_and_values_match_python_reference(spark):
    rng = random.Random(0)
    image = {
        "id": 17,
        "trade_no": "T-1",
        "amount": "BOI=",
        "n": None,
        "tags": [1, "{a}"],
    }
    base_payload = change("crm_order", "u", 4, image, image)
    payloads = [mutate_payload(rng, base_payload) for _ in range(5000)]
    messages = with_business_key(
        rewrite_envelopes(parse_payloads(spark, payloads), CATALOG), RULES
    )
    rules = {table: (rule.prefix, rule.field) for table, rule in RULES.items()}
    rows = messages.select("payload", "value", "msg_key", "key_kind").collect()
    assert len(rows) == len(payloads)
    for payload, value, *key_and_kind in (
        row for row in rows if not is_ambiguous(row.payload)
    ):
        if (expected := brute_force.parse(payload)) is None:
            assert value == payload
        else:
            expected, _ = brute_force.to_business_envelope(
                expected, {("crm_order", "amount"): 2}
            )
            assert brute_force.parse(value) == expected, payload
        assert tuple(key_and_kind) == brute_force.derive_key_and_kind(
            expected, payload, rules
        ), payload


def test_preserves_image_with_duplicate_json_keys(spark):
    payload = '{"after":{"id":1,"id":2},"op":"c"}'
    assert column(
        rewrite_envelopes(parse_payloads(spark, [payload]), CATALOG), "value"
    ) == [payload]


def test_deep_nesting_does_not_fail_the_job(spark):
    payloads = [
        '{"after":{"id":' + "[" * depth + "]" * depth + "}}" for depth in (900, 100_000)
    ]
    values = column(
        rewrite_envelopes(parse_payloads(spark, payloads), CATALOG), "value"
    )
    assert values == ['{"op":"unknown",' + payloads[0][1:], payloads[1]]


def test_debug_line_is_valid_json_when_payload_has_trailing_text(spark):
    records = parse_payloads(spark, ['{"a":1} and more', '{"a":1}}', '{"a":\r\n1}'])
    line_col = format_debug_line(F.lit("k"), F.col("payload"), F.col("is_envelope"))
    assert set(column(records.withColumn("line", line_col), "line")) == {
        '{"key":"k","value":{"a":1}}'
    }


def test_capture_patterns_match_full_names_and_preserve_regex_groups(spark):
    patterns = (r"crm\.a|crm\.b", r"crm\.(x)y", r"crm\.(.)\1")
    profile = Profile(
        "p", "topic", tuple(CaptureRule("crm", pattern) for pattern in patterns)
    )
    tables = ["a", "ab", "b", "b\n", "xy", "zz", "zx", ""]
    records = parse_payloads(
        spark, (change(table, "c", 1, None, {"id": 1}) for table in tables)
    )
    assert [
        source.table for source in column(filter_captured(records, profile), "source")
    ] == [
        "a",
        "b",
        "xy",
        "zz",
    ]
    assert route_records(records, []).count() == 0


def test_higher_sampling_rate_only_adds_keys(spark):
    keyed = spark.range(2000).selectExpr("'student_' || id AS msg_key")
    small_sample, large_sample = (
        set(sample_by_key(keyed, percent).collect()) for percent in (5, 20)
    )
    assert small_sample < large_sample
    assert 70 < len(small_sample) < 130
