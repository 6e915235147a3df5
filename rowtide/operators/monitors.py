"""Monitoring views of the keyed change feed, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.hashing import hash_bucket
from rowtide.functions.json_text import (
    json_object,
    quote,
    escape_numbers_if_needed,
    unescape_numbers,
)
from rowtide.operators.envelopes import payload_size_bytes


def format_debug_line(key: Column, payload: Column, is_envelope: Column) -> Column:
    """Format a record as single-line JSON: ``{"key":...,"value":...}``.

    Envelopes are nested as objects; other payloads are quoted. Envelopes are re-serialized so that
    line breaks or content after the closing brace cannot corrupt the output.
    """
    compact_json = unescape_numbers(
        F.get_json_object(escape_numbers_if_needed(payload), "$")
    )
    envelope_json = F.coalesce(compact_json, F.translate(payload, "\r\n", "  "))
    return json_object(
        key=quote(key),
        value=F.when(is_envelope, envelope_json).otherwise(quote(payload)),
    )


def sample_by_key(keyed_df: DataFrame, percent: int, salt: str = "tap:") -> DataFrame:
    """Sample approximately the given percentage of keys and return all of their records.

    Sampling is deterministic, and a higher rate selects a superset of the keys. The salt makes the
    sample independent of a key's bucket.
    """
    return keyed_df.filter(hash_bucket(F.concat(F.lit(salt), "msg_key"), 100) < percent)


def audit_columns() -> list[Column]:
    """Return the table name, payload size and warning flag columns for a keyed record."""
    return [
        F.col("source.table").alias("table_name"),
        payload_size_bytes().alias("size_bytes"),
        F.expr("is_envelope AND NOT has_source AS missing_source"),
        F.expr("is_envelope AND image_side IS NULL AS missing_image"),
        F.expr("key_kind = 'error' AS failed"),
    ]


def build_audit_rows(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.select("log_offset", "msg_key", "key_kind", *audit_columns())


def audit_metrics() -> list[Column]:
    """Return aggregates over audit rows. Use with ``DataFrame.observe`` to avoid a second scan."""
    flags = ("missing_source", "missing_image", "failed")
    return [
        F.count("*").alias("records"),
        F.expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    ]
