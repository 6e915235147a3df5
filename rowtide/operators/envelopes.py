"""Schema-agnostic parsing of CDC connector JSON.

An *envelope* is a payload that is a single JSON object. Null fields are treated as missing. Values
are read as strings (the content of a JSON string, otherwise the literal), so ``7`` and ``"7"`` are
equal. An envelope's *image* is ``after`` if present, otherwise ``before``.

All transformations here are projections, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import bind, let
from rowtide.functions.json_text import (
    FLAT_OBJECT_PATTERN,
    STRICT_JSON,
    as_integer,
    may_contain_negative_zero,
    parse_fields,
    escape_numbers_if_needed,
    escape_numbers,
    unescape_numbers,
)
from rowtide.functions.times import YEAR_10000_MS

IMAGE_FIELDS = ("before", "after")
UNKNOWN_OP = "unknown"
UNKNOWN_TABLE = "unknown_table"

# Standard connector payload prefix. Groups 1 and 2 capture the before and after image fields.
STANDARD_IMAGES_PATTERN = rf'\A\{{"before":(?:null|{FLAT_OBJECT_PATTERN}),"after":(?:null|{FLAT_OBJECT_PATTERN}),"source":'

_SOURCE_FIELDS = ("db", "table", "file", "pos", "row", "ts_ms", "gtid")
_STRING_MAP_TYPE = "MAP<STRING, STRING>"
_METADATA_SCHEMA = f"op STRING, ts_ms STRING, source STRUCT<{': STRING, '.join(_SOURCE_FIELDS)}: STRING>"

# Matches the concatenated field values of any envelope in which Spark parsed a number as a double.
_DOUBLE_PATTERN = r"""(?:\A|[,:\[])(?:-?[0-9]+\.[-0-9E]+|"-?Infinity")(?:\z|[,}\]])"""


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Parse ``payload`` into envelope columns. Malformed payloads never fail the job.

    Added columns (the first two are never null):

    * ``is_envelope``
    * ``has_source``: whether ``source`` is present, even if it is not an object
    * ``op``, ``ts_ms``: the values as strings
    * ``source``: a struct of strings, null unless it is an object
    * ``before``, ``after``, ``image``: string maps, null unless they are objects
    * ``image_side``: which side is the image, even if it is not an object

    Typical payloads are parsed once. Only those that are malformed or contain floating-point
    numbers are parsed again.
    """
    return _parse_log(log, IMAGE_FIELDS).withColumn(
        "image", F.expr("if(image_side = 'after', after, before)")
    )


def parse_envelope_metadata(log: DataFrame) -> DataFrame:
    """Like ``parse_envelopes``, but the images are only validated as JSON, not extracted."""
    return _parse_log(log, sides=())


def _parse_log(log: DataFrame, sides: Sequence[str]) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters never re-parse the payload.
    parsed_df = log.select(
        "*", F.inline(F.array(_parse_payload(F.col("payload"), sides)))
    )
    flags = ("is_envelope", "has_source")
    return parsed_df.withColumns({flag: F.expr(f"{flag} IS TRUE") for flag in flags})


def _parse_payload(payload: Column, sides: Sequence[str]) -> Column:
    """Parse a payload into a struct, or null if it is not an envelope."""
    schema = ", ".join(
        [_METADATA_SCHEMA, *(f"{side} {_STRING_MAP_TYPE}" for side in sides)]
    )

    def is_present(field: str) -> str:
        return f"(arg.texts.{field} IS NOT NULL OR arg.members['{field}'] IS NOT NULL)"

    field_exprs = [
        f"arg.texts.{name} AS {name}" for name in ("op", "ts_ms", "source", *sides)
    ]
    if sides:
        when_clauses = (
            f"WHEN {is_present(side)} THEN '{side}'" for side in reversed(sides)
        )
        field_exprs.append(f"CASE {' '.join(when_clauses)} END AS image_side")
    # ``members`` is set only for an envelope with a field of the wrong type. A truncated payload
    # yields a partial parse result, which must be discarded.
    envelope_sql = f"""
        if(arg.fits OR arg.members IS NOT NULL,
           struct(true AS is_envelope, {is_present("source")} AS has_source, {", ".join(field_exprs)}),
           NULL)"""

    def build_envelope(parsed: Column) -> Column:
        needs_reparse = _contains_double(parsed, sides) | may_contain_negative_zero(
            payload
        )
        escaped = F.from_json(
            escape_numbers(payload), f"_sealed STRING, {schema}", STRICT_JSON
        )
        lossless = let(escaped, lambda envelope: _unescape_envelope(envelope, sides))
        return bind(
            envelope_sql,
            fits=parsed.isNotNull() & parsed["_misfit"].isNull(),
            members=F.from_json(parsed["_misfit"], _STRING_MAP_TYPE, STRICT_JSON),
            texts=F.when(needs_reparse, lossless).otherwise(parsed),
        )

    return let(parse_fields(payload, schema), build_envelope)


def _contains_double(parsed: Column, sides: Sequence[str]) -> Column:
    # The file name always contains a dot, so skip it unless it starts like a number.
    value_exprs = [
        "arg.parsed.op",
        "arg.parsed.ts_ms",
        *(f"arg.parsed.source.{name}" for name in _SOURCE_FIELDS if name != "file"),
        "if(arg.parsed.source.file < 'A', arg.parsed.source.file, NULL)",
        *(f"map_values(arg.parsed.{side})" for side in sides),
    ]
    return bind(
        f"""(contains(arg.texts, '.') OR contains(arg.texts, 'Infinity'))
            AND arg.texts RLIKE r'{_DOUBLE_PATTERN}'""",
        texts=bind(f"concat_ws(',', {', '.join(value_exprs)})", parsed=parsed),
    )


def _unescape_envelope(sealed: Column, sides: Sequence[str]) -> Column:
    """Unescape the numbers in a parsed envelope, matching the output schema of ``parse_fields``."""
    field_paths = ["op", "ts_ms", *(f"source.{name}" for name in _SOURCE_FIELDS)]
    scalars = bind(
        f"array({', '.join(f'arg.sealed.{name}' for name in field_paths)})",
        sealed=sealed,
    )
    images = F.array(*(sealed[side] for side in sides)).cast(
        f"ARRAY<{_STRING_MAP_TYPE}>"
    )
    source_sql = ", ".join(
        f"arg.texts[{i}] AS {name}" for i, name in enumerate(_SOURCE_FIELDS, 2)
    )
    field_exprs = [
        "arg.texts[0] AS op",
        "arg.texts[1] AS ts_ms",
        f"if(arg.has_source, struct({source_sql}), NULL) AS source",
        *(f"arg.images[{i}] AS {side}" for i, side in enumerate(sides)),
        "string(NULL) AS _misfit",
    ]
    return bind(
        f"struct({', '.join(field_exprs)})",
        has_source=sealed["source"].isNotNull(),
        texts=F.transform(scalars, lambda value: unescape_numbers(value)),
        images=F.transform(
            images,
            lambda image: F.transform_values(image, lambda _, v: unescape_numbers(v)),
        ),
    )


def with_position(records: DataFrame) -> DataFrame:
    """Add the source log position and commit time to parsed or typed records.

    The *position* consists of ``file_no`` (the log file name's suffix after the last dot), ``pos``
    and ``row_no``; all three are null if any is not an integer. ``commit_ms`` is the source
    timestamp, null unless it is a positive integer before the year 10000.
    """
    pos, row_no, commit_ms = (
        as_integer(F.expr(f"string(source.{name})")) for name in ("pos", "row", "ts_ms")
    )
    file_no = as_integer(
        F.expr(
            "if(contains(source.file, '.'), substring_index(source.file, '.', -1), NULL)"
        )
    )
    position = {"file_no": file_no, "pos": pos, "row_no": row_no}
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in position)
    is_valid_timestamp = f"commit_ms > 0 AND commit_ms < {YEAR_10000_MS}"
    return records.withColumns({**position, "commit_ms": commit_ms}).withColumns(
        {
            **{name: F.expr(f"if({is_complete}, {name}, NULL)") for name in position},
            "commit_ms": F.expr(f"if({is_valid_timestamp}, commit_ms, NULL)"),
        }
    )


def flatten_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Select each record's operation, table, position and row ID as top-level columns."""
    return with_position(parsed_df).select(
        "log_offset",
        "is_envelope",
        F.when(F.col("is_envelope"), op_or_unknown()).alias("op"),
        F.col("source.db").alias("db_name"),
        F.col("source.table").alias("table_name"),
        as_integer(F.col("ts_ms")).alias("ts_ms"),
        "commit_ms",
        "file_no",
        "pos",
        "row_no",
        "image_side",
        F.col("image")["id"].alias("row_id"),
    )


def op_or_unknown() -> Column:
    return F.coalesce("op", F.lit(UNKNOWN_OP))


def table_or_unknown() -> Column:
    return F.expr(f"if(source.table != '', source.table, '{UNKNOWN_TABLE}')")


def published_payload() -> Column:
    """Return the payload to publish, with tombstones serialized as the string ``null``."""
    return F.expr("coalesce(payload, 'null')")


def payload_size_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for a tombstone."""
    return F.expr("bigint(coalesce(octet_length(payload), 0))")


def extract_image_json(side: Column) -> Column:
    """Extract the before or after image as JSON, preserving the original numeric literals.

    Uses a regex for payloads in the standard layout and falls back to JSON parsing otherwise.
    """
    group_index = F.when(side == "before", 1).otherwise(2)
    fields = F.call_function(
        "regexp_extract", F.col("payload"), F.lit(STANDARD_IMAGES_PATTERN), group_index
    )
    extracted_json = bind(
        "if(arg.members = '', NULL, '{' || arg.members || '}')", members=fields
    )
    envelope = F.from_json(
        escape_numbers_if_needed(F.col("payload")), _STRING_MAP_TYPE, STRICT_JSON
    )
    return F.coalesce(extracted_json, unescape_numbers(envelope[side]))


def parse_image_variants(side: Column) -> Column:
    """Parse the before or after image as a map of variants, distinguishing ``7`` from ``"7"``."""
    before, after = (
        F.from_json("payload", f"{name} MAP<STRING, VARIANT>", STRICT_JSON)[name]
        for name in IMAGE_FIELDS
    )
    return F.when(side == "after", after).otherwise(before)
