"""Detect schema drift in the multi-table change log and cast its rows to the declared schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rowtide.functions.binary import is_base64
from rowtide.functions.decimals import MAX_PRECISION
from rowtide.functions.expressions import to_sorted_csv, typed_literal
from rowtide.functions.json_text import NUMBER_PATTERN, as_integer, json_type
from rowtide.functions.times import (
    DAY_MS,
    YEAR_1_MS,
    YEAR_10000_MS,
    micros_to_timestamp_ntz,
)
from rowtide.operators.changes import SOURCE_ORDER_COLUMNS, get_row_changes
from rowtide.operators.envelopes import parse_image_variants
from rowtide.operators.rewrite import with_decimals
from rowtide.rules import Catalog, DeclaredColumn

# Unsigned 64-bit integers have up to 20 digits.
_MAX_INTEGER_DIGITS = 20
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?Z\z"
)


def detect_schema_drift(checked_df: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Compare the fields observed in row images with the tables and columns in ``declared_df``.

    ``status`` is ``declared``, ``undeclared`` or ``unseen``. Multiple ``json_types`` indicate a
    type change, and the offsets show when a column was first and last observed.
    """
    json_types = F.transform_values(
        parse_image_variants(F.col("image_side")), lambda _, v: json_type(v)
    )
    fields_df = get_row_changes(checked_df.withColumn("types", json_types)).selectExpr(
        "log_offset", "table_name", "explode(types) AS (column_name, json_type)"
    )
    join_keys = ["table_name", "column_name"]
    observed_df = (
        fields_df.filter("json_type IS NOT NULL")
        .groupBy(*join_keys, "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            to_sorted_csv(F.collect_list("json_type")).alias("json_types"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    expected_df = (
        declared_df.select(*join_keys).distinct().withColumn("is_declared", F.lit(True))
    )
    return observed_df.join(expected_df, join_keys, "full").selectExpr(
        *join_keys,
        """CASE WHEN is_declared IS NULL THEN 'undeclared' WHEN occurrences IS NULL THEN 'unseen'
                ELSE 'declared' END AS status""",
        "coalesce(occurrences, 0) AS occurrences",
        "json_types",
        "first_offset",
        "last_offset",
    )


def decode_changes(checked_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode the row changes of all tables into the input format of ``to_typed_changes``.

    ``plain`` maps the image's decodable decimal fields to their plain decimal strings.
    """
    decoded_decimals = F.expr("""map_from_entries(transform(
             filter(decimals, member -> member.side = image_side),
             member -> struct(member.column_name, member.plain)))""")
    changes_df = get_row_changes(
        with_decimals(checked_df, catalog).withColumn("plain", decoded_decimals)
    )
    return changes_df.select(
        "table_name", *SOURCE_ORDER_COLUMNS, "op", "image", "plain"
    )


def _parse_epoch_in_range(text: Column, unit_ms: int) -> Column:
    epoch_value = as_integer(text)
    return F.when(
        epoch_value.between(YEAR_1_MS // unit_ms, YEAR_10000_MS // unit_ms - 1),
        epoch_value,
    )


def _cast_declared_column(column: DeclaredColumn) -> Column:
    """Cast an image field to its declared type, returning null if it is missing or invalid."""
    text = F.col("image")[column.name]
    match column.data_type:
        case "integer":
            is_valid = text.rlike(rf"\A-?[0-9]{{1,{_MAX_INTEGER_DIGITS}}}\z")
            return F.when(is_valid, text.cast(DecimalType(_MAX_INTEGER_DIGITS, 0)))
        case "decimal":
            decimal_text = F.col("plain")[column.name]
            if (
                column.precision is None
                or max(column.precision, column.scale) > MAX_PRECISION
            ):
                return decimal_text
            return decimal_text.try_cast(DecimalType(MAX_PRECISION, column.scale))
        case "double":
            return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.cast("double"))
        case "boolean":
            return F.when(text.isin("true", "false"), text == "true")
        case "bytes":
            return F.when(is_base64(text), F.unbase64(text))
        case "date":
            return F.date_from_unix_date(
                _parse_epoch_in_range(text, DAY_MS).cast("int")
            )
        case "datetime":
            return micros_to_timestamp_ntz(_parse_epoch_in_range(text, 1) * 1000)
        case "timestamp":
            return F.when(
                text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp")
            )
        case _:
            return text


def to_typed_changes(changes_df: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Cast ``image`` in one table's ``decode_changes`` output to a struct of its declared columns.

    No data is lost. Decimals declared wider than Spark's 38 digits remain strings, and three map
    columns hold the remaining fields: ``undeclared`` for those not in the schema, ``rejected`` for
    failed casts, and ``oversized`` for the plain strings of decimals that overflow 38 digits.
    """
    column_names = [column.name for column in columns]
    typed_df = changes_df.withColumn(
        "typed",
        F.struct(
            *(_cast_declared_column(column).alias(column.name) for column in columns)
        ),
    )
    null_fields = F.array(
        *(F.when(F.col("typed")[name].isNull(), name) for name in column_names)
    )
    return typed_df.withColumns(
        {
            "declared": typed_literal(column_names, "ARRAY<STRING>"),
            "unfilled": null_fields,
        }
    ).selectExpr(
        *SOURCE_ORDER_COLUMNS,
        "op",
        "typed AS image",
        """map_filter(image, (name, text) ->
             text IS NOT NULL AND NOT array_contains(declared, name)) AS undeclared""",
        """map_filter(image, (name, text) ->
             text IS NOT NULL AND array_contains(unfilled, name) AND plain[name] IS NULL
           ) AS rejected""",
        """map_filter(plain, (name, text) ->
             text IS NOT NULL AND array_contains(unfilled, name)) AS oversized""",
    )


def get_conversion_outcomes(typed_df: DataFrame) -> DataFrame:
    """Return ``filled`` and ``rejected`` flags, one row per declared value in ``to_typed_changes``."""
    column_names = typed_df.schema["image"].dataType.names
    non_null_flags = F.map_from_arrays(
        typed_literal(column_names, "ARRAY<STRING>"),
        F.array(*(F.col("image")[name].isNotNull() for name in column_names)),
    )
    exploded_df = typed_df.select(
        F.explode(non_null_flags).alias("column_name", "stored"),
        "rejected",
        "oversized",
    )
    return exploded_df.selectExpr(
        "column_name",
        "stored OR map_contains_key(oversized, column_name) AS filled",
        "map_contains_key(rejected, column_name) AS rejected",
    )
