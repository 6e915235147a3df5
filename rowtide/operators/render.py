"""Serialize typed change records as JSON envelopes.

A typed record has the columns ``op``, ``ts_ms``, ``source``, ``before``, ``after`` and ``txn``.
Expressions are derived from the DataFrame schema, so new columns need no code changes here.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from rowtide.functions.decimals import (
    decimal_to_plain,
    text_to_plain,
    unscaled_to_plain,
)
from rowtide.functions.expressions import named
from rowtide.functions.values import READABLE_STYLE, ValueStyle, as_text, to_json_safe
from rowtide.operators.envelopes import IMAGE_FIELDS, op_or_unknown
from rowtide.operators.keys import DEFAULT_KEY_FIELD
from rowtide.rules import KeyRules

_BUSINESS_STYLE = ValueStyle(keep_null_entries=False)
_RAW_STYLE = ValueStyle(packed_decimals=True)


@dataclass(frozen=True)
class DecimalFields:
    """Row fields that hold decimals encoded as bytes or strings.

    ``as_bytes`` maps each unscaled binary field to its scale; ``as_text`` lists the string fields.
    """

    as_bytes: Mapping[str, int] = field(default_factory=dict)
    as_text: tuple[str, ...] = ()

    def decode(self, row: Column, row_schema: StructType) -> dict[str, Column]:
        """Decode each configured field present in ``row_schema`` to a plain decimal string."""
        decoded = {}
        for name in row_schema.names:
            if name in self.as_bytes:
                decoded[name] = unscaled_to_plain(row[name], self.as_bytes[name])
            elif name in self.as_text:
                decoded[name] = text_to_plain(row[name])
        return decoded


NO_DECIMAL_FIELDS = DecimalFields()


def normalize_columns(
    df: DataFrame, *columns: str, style: ValueStyle = READABLE_STYLE
) -> DataFrame:
    """Recursively convert the given columns (all by default) to JSON-safe values."""
    return df.withColumns(
        {
            name: to_json_safe(named(name), df.schema[name].dataType, style)
            for name in columns or df.columns
        }
    )


def select_images(records_df: DataFrame) -> DataFrame:
    """Add ``image`` (``after``, falling back to ``before``) and drop records that have neither."""
    return records_df.withColumn("image", F.coalesce("after", "before")).filter(
        "image IS NOT NULL"
    )


def decode_image_decimals(
    records_df: DataFrame, decimal_fields: DecimalFields
) -> DataFrame:
    """Return every decimal in each row image as a plain string, regardless of its encoding."""
    image = F.col("image")
    row_schema = records_df.schema["after"].dataType
    decoded = {
        field.name: decimal_to_plain(image[field.name])
        for field in row_schema
        if isinstance(field.dataType, DecimalType)
    } | decimal_fields.decode(image, row_schema)
    return select_images(records_df).select(
        "log_offset", *(text.alias(name) for name, text in decoded.items())
    )


def _decode_image(
    row: Column, row_schema: StructType, decimal_fields: DecimalFields
) -> Column:
    values = {
        field.name: to_json_safe(row[field.name], field.dataType, _BUSINESS_STYLE)
        for field in row_schema
    } | decimal_fields.decode(row, row_schema)
    return F.when(
        row.isNotNull(),
        F.struct(*(value.alias(name) for name, value in values.items())),
    )


def with_business_envelope(
    records_df: DataFrame, decimal_fields: DecimalFields = NO_DECIMAL_FIELDS
) -> DataFrame:
    """Add the consumer-ready JSON envelope as ``value``.

    Decimals are decoded, database and table are promoted to top-level fields, and null fields are
    omitted. The ``source``, ``before`` and ``after`` columns are returned in their normalized form.
    """
    envelope = F.struct(
        op_or_unknown().alias("op"),
        "ts_ms",
        "source",
        *IMAGE_FIELDS,
        F.col("source.db").alias("database"),
        F.col("source.table").alias("table"),
    )
    normalized_df = normalize_columns(
        records_df, "source", style=_BUSINESS_STYLE
    ).withColumns(
        {
            side: _decode_image(
                F.col(side), records_df.schema[side].dataType, decimal_fields
            )
            for side in IMAGE_FIELDS
        }
    )
    return normalized_df.withColumn(
        "value", F.to_json(envelope, {"ignoreNullFields": "true"})
    )


def with_raw_envelope(records_df: DataFrame) -> DataFrame:
    """Add ``value`` in the connector's default JSON format: encoded decimals and explicit nulls."""
    envelope = F.struct(
        *IMAGE_FIELDS, "source", "op", "ts_ms", F.col("txn").alias("transaction")
    )
    return normalize_columns(
        records_df, "source", "txn", *IMAGE_FIELDS, style=_RAW_STYLE
    ).withColumn("value", F.to_json(envelope, {"ignoreNullFields": "false"}))


def to_change_log(table_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the typed records of multiple tables into one change log in the connector's format."""
    log_dfs = (
        with_raw_envelope(records_df).selectExpr(
            "log_offset",
            "captured_at",
            "source.db || '.' || source.table AS channel",
            "nullif(to_json(struct(coalesce(after, before).id AS id)), '{}') AS record_key",
            "value AS payload",
        )
        for records_df in table_dfs
    )
    return reduce(DataFrame.unionByName, log_dfs)


def to_parsed_envelopes(
    records_df: DataFrame,
    rules: KeyRules,
    decimal_fields: DecimalFields = NO_DECIMAL_FIELDS,
    extra_fields: Iterable[str] = (),
) -> DataFrame:
    """Add the business envelope as ``value`` and convert typed records to parsed envelopes.

    The parsed columns are derived from the typed columns without parsing the JSON. ``image``
    contains only the key fields and ``extra_fields``.
    """
    rendered_df = with_business_envelope(records_df, decimal_fields)
    selected_fields = {DEFAULT_KEY_FIELD, *extra_fields} | {
        rule.field for rule in rules.values()
    }
    row = F.coalesce("after", "before")
    map_args = [
        arg
        for field in rendered_df.schema["after"].dataType
        if field.name in selected_fields
        for arg in (F.lit(field.name), as_text(row[field.name], field.dataType))
    ]
    source_fields_sql = ", ".join(
        f"string(source.{name}) AS {name}"
        for name in ("table", "file", "pos", "row", "ts_ms")
    )
    parsed_columns = {
        "payload": F.col("value"),
        "is_envelope": F.lit(True),
        "has_source": F.expr("source IS NOT NULL"),
        "op": op_or_unknown(),
        "ts_ms": F.expr("string(ts_ms)"),
        "source": F.expr(f"struct({source_fields_sql})"),
        "image_side": F.expr("nvl2(after, 'after', nvl2(before, 'before', NULL))"),
        "image": F.when(
            row.isNotNull(), F.create_map(*map_args).cast("MAP<STRING, STRING>")
        ),
    }
    return rendered_df.withColumns(parsed_columns).drop(*IMAGE_FIELDS, "txn")
