import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rowtide.functions import binary, decimals, hashing, json_text, times
from rowtide.operators.render import normalize_columns
from tests import brute_force
from tests.helpers import make_df


def apply_column_function(spark, function, values):
    return [
        row[0]
        for row in make_df(spark, x=values).select(function(F.col("x"))).collect()
    ]


def test_packed_decimals_decode_to_plain_strings(spark):
    packed = ["BOI=", "+x4=", "AA==", "AIA=", "/w==", "", None]
    decoded = apply_column_function(
        spark, lambda x: decimals.unscaled_to_plain(F.unbase64(x), 2), packed
    )
    assert decoded == ["12.50", "-12.50", "0.00", "1.28", "-0.01", None, None]


@pytest.mark.parametrize("scale", [0, 18, 70])
def test_unscaled_bytes_of_any_width_decode_exactly(spark, scale):
    rng = random.Random(scale)
    values = [rng.randbytes(1000)]
    for size in range(1, 40):
        tail_size = size - 1
        values += [rng.randbytes(size), bytes(size), b"\xff" * size]
        values += [
            b"\x80" + bytes(tail_size),
            b"\x7f" + b"\xff" * tail_size,
            b"\xff" + bytes(tail_size),
        ]
        values.append((-(10**size)).to_bytes(size, signed=True))
    decoded = apply_column_function(
        spark, lambda x: decimals.unscaled_to_plain(x, scale), values
    )
    assert decoded == [
        brute_force.decode_decimal_bytes(value, scale) for value in values
    ]


@pytest.mark.parametrize(
    ("precision", "scale"), [(1, 0), (12, 2), (18, 18), (19, 0), (38, 10)]
)
def test_packed_decimals_use_minimal_bytes_and_round_trip(spark, precision, scale):
    boundaries = [2**bits + delta for bits in range(127) for delta in (-1, 0, 1)] + [
        10**precision - 1
    ]
    numbers = [
        Decimal(f"{sign * boundary}e-{scale}")
        for boundary in boundaries
        if boundary < 10**precision
        for sign in (1, -1)
    ]
    column = pa.array(numbers, pa.decimal128(precision, scale))
    data_type = DecimalType(precision, scale)
    packed = apply_column_function(
        spark, lambda x: decimals.decimal_to_packed(x, data_type), column
    )
    assert packed == [brute_force.packed(number) for number in numbers]
    decoded = apply_column_function(
        spark, lambda x: decimals.unscaled_to_plain(F.unbase64(x), scale), packed
    )
    assert decoded == [brute_force.plain(number) for number in numbers]


def test_text_to_plain_never_rounds(spark):
    cases = {
        "1.5E+3": "1500",
        "2.00e-8": "0.0000000200",
        "+007.5": "7.5",
        ".5": "0.5",
        "5.": "5",
        "-0.0": "0.0",
        "0e5": "0",
        "-1e99": "-1" + "0" * 99,
        **dict.fromkeys(
            ["", ".", "-", "e5", "1e100", " 1", "1\n", "1,5", "1.2.3", "٣", None]
        ),
    }
    assert apply_column_function(spark, decimals.text_to_plain, list(cases)) == list(
        cases.values()
    )


def test_base64_has_no_line_breaks(spark):
    encoded = apply_column_function(
        spark, binary.to_base64, [b"\x00\xff\x10", b"", bytes(100)]
    )
    assert encoded == ["AP8Q", "", "A" * 134 + "=="]


def test_murmur2_matches_kafka(spark):
    rng = random.Random(0)
    keys = [b"student_7", *(rng.randbytes(size) for size in range(40))]
    hashes = apply_column_function(spark, hashing.murmur2, keys)
    assert hashes[0] == 885878825
    assert hashes == [brute_force.murmur2(key) for key in keys]


def random_json(rng: random.Random, depth: int):
    names = ["a", "", ":null", ',"b":null', "c\\", "{", "1.5"]
    numbers = ["1.50", "-0.0", "2e400", "7", "0.1234567890123456789012", "9" * 60]
    kind = rng.randrange(5 if depth else 3)
    if kind == 3:
        return [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == 4:
        member_names = rng.sample(names, rng.randrange(6))
        return {name: random_json(rng, depth - 1) for name in member_names}
    return [None, rng.choice(names), brute_force.JsonNumber(rng.choice(numbers))][kind]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(0)
    return [{"x": random_json(rng, 4), "y": random_json(rng, 4)} for _ in range(1000)]


def test_only_null_members_are_dropped(spark, documents):
    actual = apply_column_function(
        spark, json_text.drop_null_members, list(map(brute_force.literal, documents))
    )
    assert actual == [brute_force.literal(brute_force.drop_nulls(d)) for d in documents]


def test_escaped_numbers_round_trip_through_json_parser(spark, documents):
    def round_trip(text):
        return json_text.unescape_numbers(
            F.get_json_object(json_text.escape_numbers_if_needed(text), "$")
        )

    json_strings = list(map(brute_force.literal, documents))
    assert apply_column_function(spark, round_trip, json_strings) == json_strings


def test_large_documents_do_not_overflow_regex_stack(spark):
    members = {f"m{n}": [brute_force.JsonNumber("1"), '\\"'] for n in range(20_000)}
    document = members | {
        "note": '"' * 200_000,
        "gone": None,
        "x": brute_force.JsonNumber("1.50"),
    }

    def transform(text):
        return json_text.unescape_numbers(
            json_text.drop_null_members(json_text.escape_numbers(text))
        )

    (actual,) = apply_column_function(spark, transform, [brute_force.literal(document)])
    assert actual == brute_force.literal(brute_force.drop_nulls(document))


def test_as_integer_rejects_malformed_and_out_of_range_values(spark):
    cases = {"7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "+7", " 7", "7\n", "7.0", "", "-", None])
    assert apply_column_function(spark, json_text.as_integer, list(cases)) == list(
        cases.values()
    )


def test_day_of_uses_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    assert apply_column_function(spark, times.day_of, timestamps) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]


def test_epoch_ms_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.epoch_ms(datetime(2025, 3, 9))


def test_normalize_columns_handles_nested_schema_in_batch_and_streaming(
    spark, tmp_path
):
    df = spark.sql("""SELECT 1.5D AS `dotted.name`,
                  array(array(0.00000001BD, NULL), NULL) AS grid,
                  map(DATE '1970-01-02',
                      named_struct('a b', X'00FF10', 'none', string(NULL))) AS days,
                  TIMESTAMP_NTZ '2025-03-09 02:30:00.0015' AS wall_clock,
                  TIMESTAMP '2025-03-09 02:30:00.50Z' AS instant""")
    expected = {
        "dotted.name": 1.5,
        "grid": [["0.00000001", None], None],
        "days": {"1": {"a b": "AP8Q", "none": None}},
        "wall_clock": 1741487400001,
        "instant": "2025-03-09T02:30:00.5Z",
    }
    assert normalize_columns(df).first().asDict(recursive=True) == expected

    df.write.parquet(f"{tmp_path}/in")
    stream_df = normalize_columns(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in")
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().asDict(recursive=True) == expected
    )
