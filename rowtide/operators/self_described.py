"""Build business envelopes from connector JSON with an embedded schema.

Each record is ``{"schema": ..., "payload": ...}``, with the schema in Kafka Connect format. The
schema includes the scale of every decimal, so there is no separate catalog to keep in sync.

A log typically contains only a few distinct schemas. Those in a batch are compiled into column
expressions, and each record is converted using the expression for its own schema.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions.binary import is_base64
from rowtide.functions.decimals import unscaled_to_plain
from rowtide.functions.expressions import let
from rowtide.functions.json_text import (
    STRICT_JSON,
    drop_null_members,
    escape_numbers_if_needed,
    unescape_numbers,
)
from rowtide.operators.envelopes import IMAGE_FIELDS, UNKNOWN_OP, parse_envelopes
from rowtide.operators.rewrite import rewrite_envelopes

DECIMAL_LOGICAL_NAME = "org.apache.kafka.connect.data.Decimal"

# Batches with more schemas than this are processed in multiple passes to keep query plans small.
_SCHEMAS_PER_PASS = 32
# Set well above real database limits; these stop a corrupt schema from creating huge plans or values.
_MAX_SCALE, _MAX_DEPTH = 20_000, 32


@dataclass(frozen=True)
class _Reader:
    """The Spark type used to parse a JSON value and the function that decodes its decimals.

    Leaf values are parsed as variants to preserve their JSON type even if it contradicts the schema.
    """

    data_type: DataType
    convert: Callable[[Column], Column]


_PASSTHROUGH_READER = _Reader(VariantType(), lambda value: value)


def rewrite_self_described(log: DataFrame) -> DataFrame:
    """Parse a log and rewrite it like ``rewrite_envelopes``, decoding decimals by embedded schema.

    Structs keep the fields listed in their schema, in schema order. Decimals with no bytes are
    omitted, and unencoded ones pass through. If a schema is missing, invalid or does not match its
    payload, the record is rewritten with its values unchanged. Malformed input never fails the job.

    The distinct schemas are collected eagerly, so ``log`` must be a batch DataFrame.
    """
    payload = F.col("payload")
    wrapper = F.from_json(
        escape_numbers_if_needed(payload), "schema STRING, payload STRING", STRICT_JSON
    )
    is_wrapped = F.col("_inner").startswith("{") & payload.contains('"schema"')
    unwrapped_df = (
        log.select("*", F.inline(F.array(wrapper)).alias("_schema", "_inner"))
        .withColumn("_inner", F.when(is_wrapped, F.col("_inner")))
        .withColumn("_id", F.sha2(F.when(is_wrapped, F.col("_schema")), 256))
        .fillna({"_id": ""})
    )
    schemas = (
        unwrapped_df.filter("_id != ''")
        .select("_id", "_schema")
        .distinct()
        .toLocalIterator()
    )
    readers = {
        schema_id: reader
        for schema_id, schema in schemas
        if (reader := _build_envelope_reader(schema))
    }

    def convert_records(selected_ids: list[str], include_unmatched: bool) -> DataFrame:
        envelopes = (
            F.when(F.col("_id") == schema_id, _render_envelope(readers[schema_id]))
            for schema_id in selected_ids
        )
        in_other_pass = F.col("_id").isin(sorted(readers.keys() - set(selected_ids)))
        selected_df = unwrapped_df.filter(
            ~in_other_pass if include_unmatched else F.col("_id").isin(selected_ids)
        )
        envelope = F.coalesce(*envelopes, F.lit(None).cast("string"))
        return selected_df.select("*", F.explode(F.array(envelope)).alias("_value"))

    schema_ids = sorted(readers)
    start_indices = range(0, max(len(schema_ids), 1), _SCHEMAS_PER_PASS)
    pass_dfs = (
        convert_records(schema_ids[start : start + _SCHEMAS_PER_PASS], start == 0)
        for start in start_indices
    )
    converted_df = reduce(DataFrame.union, pass_dfs).withColumn(
        "payload", F.coalesce("_value", unescape_numbers(F.col("_inner")), payload)
    )
    return (
        rewrite_envelopes(
            parse_envelopes(converted_df.drop("_schema", "_inner", "_id")), catalog={}
        )
        .withColumn("value", F.coalesce("_value", "value"))
        .drop("_value")
    )


def _build_envelope_reader(schema: str) -> _Reader | None:
    try:
        fields = {field["field"]: field for field in json.loads(schema)["fields"]}
        field_readers = {
            name: (
                _build_reader(fields[name], depth=1)
                if name in fields
                else _PASSTHROUGH_READER
            )
            for name in ("source", *IMAGE_FIELDS)
        }
    except (
        AttributeError,
        KeyError,
        OverflowError,
        RecursionError,
        TypeError,
        ValueError,
    ):
        return None
    return _build_struct_reader(
        {"op": _PASSTHROUGH_READER, "ts_ms": _PASSTHROUGH_READER} | field_readers
    )


def _render_envelope(reader: _Reader) -> Column:
    """Render the inner payload as a business envelope, or return null on a schema mismatch."""

    def build_envelope_struct(fields: Column) -> Column:
        source = F.try_parse_json(F.to_json(fields["source"]))
        op = F.when(~F.is_variant_null(fields["op"]), fields["op"])
        return F.struct(
            F.coalesce(op, F.lit(UNKNOWN_OP).cast("variant")).alias("op"),
            *(fields[name].alias(name) for name in ("ts_ms", "source", *IMAGE_FIELDS)),
            F.variant_get(source, "$.db", "variant").alias("database"),
            F.variant_get(source, "$.table", "variant").alias("table"),
        )

    def render(parsed: Column) -> Column:
        envelope = F.to_json(let(reader.convert(parsed), build_envelope_struct))
        return F.when(
            parsed["_misfit"].isNull(), unescape_numbers(drop_null_members(envelope))
        )

    payload_schema = StructType(
        [*reader.data_type, StructField("_misfit", StringType())]
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_misfit"}
    return let(F.from_json("_inner", payload_schema, options), render)


def _build_reader(schema: dict, depth: int) -> _Reader:
    if depth > _MAX_DEPTH:
        raise ValueError("the schema is nested too deeply")
    if schema.get("name") == DECIMAL_LOGICAL_NAME:
        return _build_decimal_reader(
            max(int(schema.get("parameters", {}).get("scale", 0)), 0)
        )
    match schema["type"]:
        case "struct" if schema["fields"]:
            return _build_struct_reader(
                {f["field"]: _build_reader(f, depth + 1) for f in schema["fields"]}
            )
        case "array":
            item_reader = _build_reader(schema["items"], depth + 1)
            return _Reader(
                ArrayType(item_reader.data_type),
                lambda items: F.transform(items, item_reader.convert),
            )
        case "map":
            value_reader = _build_reader(schema["values"], depth + 1)
            return _Reader(
                MapType(StringType(), value_reader.data_type),
                lambda entries: F.transform_values(
                    entries, lambda _, value: value_reader.convert(value)
                ),
            )
    return _PASSTHROUGH_READER


def _build_struct_reader(members: dict[str, _Reader]) -> _Reader:
    def convert(value: Column) -> Column:
        converted_fields = (
            reader.convert(value[name]).alias(name) for name, reader in members.items()
        )
        return F.when(value.isNotNull(), F.struct(*converted_fields))

    if len({name.casefold() for name in members if name.isprintable()}) < len(members):
        raise ValueError("names must be printable and differ in more than case")
    fields = [StructField(name, reader.data_type) for name, reader in members.items()]
    return _Reader(StructType(fields), convert)


def _build_decimal_reader(scale: int) -> _Reader:
    def convert(value: Column) -> Column:
        text = value.cast("string")
        is_encoded = (F.schema_of_variant(value) == "STRING") & is_base64(text)
        decoded = unscaled_to_plain(F.unbase64(text), scale)
        return F.when(is_encoded, decoded.cast("variant")).otherwise(value)

    if scale > _MAX_SCALE:
        raise ValueError(f"a scale of {scale} is not plausible")
    return _Reader(VariantType(), convert)
