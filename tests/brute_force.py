"""Pure Python reference implementations of the per-record rules, for testing Spark expressions."""

import base64
import hashlib
import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa


class JsonNumber(str):
    """A JSON number that preserves its source text and never compares equal to a JSON string."""

    __hash__ = str.__hash__

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and str(self) == str(other)


def parse(payload: str | None) -> dict | None:
    """Parse a payload into an envelope dict, or return None if it is not a JSON object."""
    try:
        value = json.loads(payload or "", parse_int=JsonNumber, parse_float=JsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def literal(value) -> str:
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(literal, value)) + "]"
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{literal(k)}:{literal(v)}" for k, v in value.items()) + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def text(value, *path: str) -> str | None:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    if value is None:
        return None
    return str(value) if isinstance(value, str) else literal(value)


def get_image(envelope: dict):
    return (
        envelope.get("before") if envelope.get("after") is None else envelope["after"]
    )


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(member)
            for name, member in value.items()
            if member is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def derive_key_and_kind(
    envelope: dict | None, hash_input: str | None, rules: dict
) -> tuple[str, str]:
    """Return the key and kind of a parsed message. ``rules`` maps tables to (prefix, field)."""
    digest = hashlib.sha256(
        ("null" if hash_input is None else hash_input).encode()
    ).hexdigest()[:16]
    error = (f"error-{digest}", "error")
    if envelope is None:
        return error
    source = envelope.get("source")
    image = get_image(envelope)
    if not all(isinstance(obj, dict | None) for obj in (source, image)):
        return error

    def format_field(obj, name: str) -> str:
        return "null" if text(obj, name) is None else text(obj, name)

    if image is not None:
        table = text(source, "table")
        prefix, field = rules.get(table, (f"{table or 'unknown_table'}_", "id"))
        return prefix + format_field(image, field), (
            "rule" if table in rules else "default"
        )

    for raw_ts in (text(envelope, "ts_ms"), text(source, "ts_ms"), "0"):
        if raw_ts is None:
            continue
        if not re.fullmatch("-?[0-9]+", raw_ts) or not -(2**63) <= int(raw_ts) < 2**63:
            return error
        if ts_ms := int(raw_ts):
            break
    if (
        ts_ms
        or text(source, "file")
        or (text(source, "pos"), text(source, "row")) != (None, None)
    ):
        position = "-".join(
            format_field(source, name) for name in ("file", "pos", "row")
        )
        return f"unknown-{ts_ms}-{position}-{format_field(envelope, 'op')}", "position"
    return f"unknown-{digest}", "content"


def bucket_for_key(key: str, num_buckets: int = 16) -> int:
    return int.from_bytes(hashlib.sha256(key.encode()).digest()[:4]) % num_buckets


def murmur2(data: bytes) -> int:
    multiplier, num_words = 0x5BD1E995, len(data) // 4
    state = 0x9747B28C ^ len(data)
    for offset in range(0, 4 * num_words, 4):
        word = int.from_bytes(data[offset : offset + 4], "little") * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if tail := data[4 * num_words :]:
        state = (state ^ int.from_bytes(tail, "little")) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31


def plain(number: Decimal) -> str:
    return format(number if number else number.copy_abs(), "f")


def decode_decimal_bytes(data: bytes | None, scale: int) -> str | None:
    return (
        plain(Decimal(f"{int.from_bytes(data, signed=True)}e-{scale}"))
        if data
        else None
    )


def normalize_decimal_text(raw_text: str | None) -> str | None:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?"
    return plain(Decimal(raw_text)) if re.fullmatch(pattern, raw_text or "") else None


def packed(number: Decimal) -> str:
    unscaled = int(plain(number).replace(".", ""))
    num_bytes = max(unscaled, ~unscaled).bit_length() // 8 + 1
    return base64.b64encode(unscaled.to_bytes(num_bytes, signed=True)).decode()


def to_business_envelope(
    envelope: dict, scales: dict[tuple[str, str], int]
) -> tuple[dict, int]:
    """Return the business envelope and decoded decimal count, given scales by (table, column)."""
    field_names = ("op", "ts_ms", "source", "before", "after")
    result = {"op": "unknown"} | drop_nulls(
        {name: envelope.get(name) for name in field_names}
    )
    if isinstance(source := result.get("source"), dict):
        result |= drop_nulls(
            {"database": source.get("db"), "table": source.get("table")}
        )
    decoded_count = 0
    for image in (result.get("before"), result.get("after")):
        for name, member in image.items() if isinstance(image, dict) else ():
            scale = scales.get((text(source, "table"), name))
            is_base64 = (
                type(member) is str
                and len(member) % 4 == 0
                and re.fullmatch("[A-Za-z0-9+/]+={0,2}", member)
            )
            if scale is not None and is_base64:
                image[name] = decode_decimal_bytes(base64.b64decode(member), scale)
                decoded_count += 1
    return result, decoded_count


def to_json_value(value, data_type: pa.DataType, encode_decimal=plain):
    """Convert a typed value to its JSON envelope representation, preserving nulls."""
    if value is None or isinstance(value, str):
        return value
    if pa.types.is_struct(data_type):
        return {
            f.name: to_json_value(value[f.name], f.type, encode_decimal)
            for f in data_type
        }
    if pa.types.is_map(data_type):
        return {
            str(k): to_json_value(v, data_type.item_type, encode_decimal)
            for k, v in value
        }
    if pa.types.is_list(data_type):
        return [
            to_json_value(item, data_type.value_type, encode_decimal) for item in value
        ]
    match value:
        case Decimal():
            return encode_decimal(value)
        case bytes():
            return base64.b64encode(value).decode()
        case datetime(tzinfo=None):
            return (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        case datetime():
            iso_text = (
                value.astimezone(UTC)
                .replace(tzinfo=None)
                .isoformat(timespec="microseconds")
            )
            return iso_text.rstrip("0").rstrip(".") + "Z"
        case date():
            return (value - date(1970, 1, 1)).days
    return value


def _to_compact_json(value) -> str:
    compact = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(?:u(00..)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], compact
    )


def raw_envelope(record: dict, schema: pa.Schema) -> str:
    names = ("before", "after", "source", "op", "ts_ms")
    fields = {
        name: to_json_value(record[name], schema.field(name).type, packed)
        for name in names
    }
    return _to_compact_json(fields | {"transaction": record["txn"]})


def business_envelope(record: dict, schema: pa.Schema) -> str:
    def convert_image(row: dict | None):
        if row and "credit_bytes" in row:
            row = row | {
                "credit_bytes": decode_decimal_bytes(row["credit_bytes"], 18),
                "rebate_text": normalize_decimal_text(row["rebate_text"]),
            }
        return to_json_value(row, schema.field("after").type)

    envelope = {
        "op": "unknown" if record["op"] is None else record["op"],
        "ts_ms": record["ts_ms"],
        "source": record["source"],
        "before": convert_image(record["before"]),
        "after": convert_image(record["after"]),
        "database": text(record["source"], "db"),
        "table": text(record["source"], "table"),
    }
    return _to_compact_json(drop_nulls(envelope))
