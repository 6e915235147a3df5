"""Business keys: one stable key for an entity and all of its child rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import typed_literal
from rowtide.functions.hashing import fingerprint
from rowtide.functions.json_text import as_integer
from rowtide.operators.envelopes import published_payload, table_or_unknown
from rowtide.rules import KeyRules

DEFAULT_KEY_FIELD = "id"

_KEY_KIND_SQL = """
    CASE
      WHEN NOT is_envelope
        OR (has_source AND source IS NULL)
        OR (image_side IS NOT NULL AND image IS NULL) THEN 'error'
      WHEN image IS NOT NULL THEN if(_has_rule, 'rule', 'default')
      WHEN _time IS NULL THEN 'error'
      WHEN source.file != '' OR coalesce(source.pos, source.row) IS NOT NULL OR _time != 0
        THEN 'position'
      ELSE 'content'
    END
"""
_TIMESTAMP_TEXT_SQL = (
    r"if(ts_ms IS NULL OR ts_ms RLIKE r'\A-?0+\z', coalesce(source.ts_ms, '0'), ts_ms)"
)
_POSITION_KEY_SQL = """
    array_join(
      array('unknown', string(_time), source.file, source.pos, source.row, op), '-', 'null')
"""


def _look_up_by_table(values_by_table: dict[str, str]) -> Column:
    return typed_literal(values_by_table, "MAP<STRING, STRING>")[F.col("source.table")]


def has_rule(rules: KeyRules) -> Column:
    return F.array_contains(
        typed_literal(list(rules), "ARRAY<STRING>"), F.col("source.table")
    )


def key_field(rules: KeyRules) -> Column:
    """Return the name of the key field for the record's table."""
    field = _look_up_by_table({table: rule.field for table, rule in rules.items()})
    return F.coalesce(field, F.lit(DEFAULT_KEY_FIELD))


def extract_key_value(rules: KeyRules, image_column: str = "image") -> Column:
    """Return the key field's string value from ``image_column``, or null if it is missing."""
    return F.col(image_column)[key_field(rules)]


def entity_key(rules: KeyRules, image_column: str = "image") -> Column:
    """Build an image's entity key from its rule's prefix and field, defaulting to ``<table>_<id>``.

    A missing field becomes the string ``null``, so those rows still get a key and stay in order.
    """
    prefix = _look_up_by_table({table: rule.prefix for table, rule in rules.items()})
    return F.concat(
        F.coalesce(prefix, F.concat(table_or_unknown(), F.lit("_"))),
        F.coalesce(extract_key_value(rules, image_column), F.lit("null")),
    )


def with_business_key(parsed_df: DataFrame, rules: KeyRules) -> DataFrame:
    """Add ``msg_key`` and ``key_kind`` to parsed records. Every record gets a key.

    ============  ==========================================  ===============================
    ``key_kind``  The record has                              ``msg_key``
    ============  ==========================================  ===============================
    rule          an image, and its table has a rule          prefix and key field
    default       an image, but no rule                       ``<table>_<id>``
    position      no image, but a timestamp or log position   ``unknown-ts-file-pos-row-op``
    content       no image, timestamp or log position         ``unknown-<fingerprint>``
    error         no envelope, or a field of the wrong type   ``error-<fingerprint>``
    ============  ==========================================  ===============================

    Keys depend only on the record, so a record replayed after a restart gets the same key.
    """
    kind = F.col("key_kind")
    payload_hash = fingerprint(published_payload())
    key = (
        F.when(kind.isin("rule", "default"), entity_key(rules))
        .when(kind == "position", F.expr(_POSITION_KEY_SQL))
        .when(kind == "content", F.concat(F.lit("unknown-"), payload_hash))
        .otherwise(F.concat(F.lit("error-"), payload_hash))
    )
    timestamp_ms = F.when(
        F.col("image").isNull(), as_integer(F.expr(_TIMESTAMP_TEXT_SQL))
    )
    return (
        parsed_df.withColumns({"_time": timestamp_ms, "_has_rule": has_rule(rules)})
        .withColumn("key_kind", F.expr(_KEY_KIND_SQL))
        .withColumn("msg_key", key)
        .drop("_time", "_has_rule")
    )
