"""Entity erasure for the stored log, preserving the keys and positions that consumers need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import STRICT_JSON, escape_numbers, unescape_numbers
from rowtide.operators.changes import change_records, precedence
from rowtide.operators.envelopes import IMAGE_FIELDS
from rowtide.operators.keys import DEFAULT_KEY_FIELD, entity_key, key_field
from rowtide.rules import KeyRules
from rowtide.storage import materialize_with_metrics

# Broadcast key sets up to this size to avoid shuffling the log. Larger sets use a regular join.
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def find_deleted_entities(
    validated_df: DataFrame, table: str, rules: KeyRules
) -> DataFrame:
    """Return the ``entity_key`` of each row in ``table`` whose latest change is a delete."""
    latest_change = F.max_by(
        F.struct("op", entity_key(rules).alias("entity_key")), precedence()
    )
    records = change_records(validated_df).filter(F.col("table_name") == table)
    latest_df = records.groupBy("row_id").agg(latest_change.alias("last"))
    return latest_df.filter("last.op = 'd'").select("last.entity_key")


def erase_entities(parsed_df: DataFrame, keys: DataFrame, rules: KeyRules) -> DataFrame:
    """Redact images whose ``entity_key`` is in ``keys``, retaining only the ID and key fields.

    Before and after images are matched independently, regardless of database, operation or
    position, so a row reassigned to another entity keeps that entity's image. Unmatched payloads
    are preserved byte for byte. Adds ``sides`` (none, before, after or both), ``removed`` (the
    number of fields removed) and ``erased_keys``.
    """

    def is_key_field(name: Column) -> Column:
        return (name == DEFAULT_KEY_FIELD) | (name == key_field(rules))

    def count_removed_fields(side: str) -> Column:
        removed_fields = F.map_filter(
            side, lambda name, value: value.isNotNull() & ~is_key_field(name)
        )
        return F.when(_has_matched_key(side), F.size(removed_fields)).otherwise(0)

    def select_key_fields(fields: Column) -> Column:
        return F.map_filter(fields, lambda name, _: is_key_field(name))

    def redact_image(name: Column, value: Column) -> Column:
        is_match = ((name == "before") & _has_matched_key("before")) | (
            (name == "after") & _has_matched_key("after")
        )
        redacted_json = F.to_json(
            select_key_fields(value.try_cast("MAP<STRING, VARIANT>"))
        )
        return F.when(is_match, F.parse_json(redacted_json)).otherwise(value)

    envelope = F.from_json(
        escape_numbers(F.col("payload")), "MAP<STRING, VARIANT>", STRICT_JSON
    )
    # VARIANT rejects objects with duplicate keys, so rebuild those payloads from the parsed columns.
    fallback_images = (
        F.when(_has_matched_key(s), select_key_fields(F.col(s)))
        .otherwise(F.col(s))
        .alias(s)
        for s in IMAGE_FIELDS
    )
    redacted_payload = F.coalesce(
        unescape_numbers(F.to_json(F.transform_values(envelope, redact_image))),
        F.to_json(F.struct(*fallback_images, "source", "op", "ts_ms")),
    )
    matched_sides = F.expr(
        "nvl2(_before, nvl2(_after, 'both', 'before'), nvl2(_after, 'after', 'none'))"
    )
    output_columns = {
        "sides": matched_sides,
        "removed": count_removed_fields("before") + count_removed_fields("after"),
        "erased_keys": F.expr("array_distinct(array_compact(array(_before, _after)))"),
        "payload": F.when(matched_sides == "none", F.col("payload")).otherwise(
            redacted_payload
        ),
    }
    return (
        _with_matched_keys(parsed_df, keys, rules)
        .withColumns(output_columns)
        .drop("_before", "_after")
    )


def _with_matched_keys(
    parsed_df: DataFrame, keys: DataFrame, rules: KeyRules
) -> DataFrame:
    """Add ``_before`` and ``_after``: each image's entity key if it is in ``keys``, else null."""
    keys, metrics = materialize_with_metrics(
        keys.select("entity_key").distinct(),
        size=F.expr("sum(octet_length(entity_key) + 32)"),
    )
    for side in IMAGE_FIELDS:
        has_key = F.expr(f"{side} IS NOT NULL AND source.table != ''")
        lookup_df = keys.select(F.col("entity_key").alias(f"_{side}"))
        if (metrics["size"] or 0) <= _BROADCAST_THRESHOLD_BYTES:
            lookup_df = F.broadcast(lookup_df)
        join_key = F.when(has_key, entity_key(rules, side))
        parsed_df = parsed_df.join(lookup_df, join_key == F.col(f"_{side}"), "left")
    return parsed_df


def _has_matched_key(side: str) -> Column:
    return F.col(f"_{side}").isNotNull()
