"""Fast path for rewriting payloads that use the standard connector layout.

These payloads have a fixed field order and no nested objects in their images. Once validated as
JSON, they can be split into segments and edited as text, which is several times faster than
rebuilding them. Each edit returns null if it does not find the expected formatting. That null
propagates to the result, so the caller can fall back to the general method.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.expressions import let
from rowtide.functions.json_text import FLAT_OBJECT_PATTERN
from rowtide.operators.envelopes import STANDARD_IMAGES_PATTERN

_DROPPED_FIELDS_PATTERN = (
    r'(?:,"(?:transaction|ts_us|ts_ns)":(?:null|[0-9]+|\{[^{}]*\}))*+'
)
_LAYOUT_PATTERN = rf'{STANDARD_IMAGES_PATTERN}{FLAT_OBJECT_PATTERN}{_DROPPED_FIELDS_PATTERN},("op":"\w*","ts_ms":[0-9]+){_DROPPED_FIELDS_PATTERN}\}}\z'

# This control character cannot appear unescaped in JSON, so it is a safe delimiter. The first
# segment is empty only if the layout matched. Each object's fields get a leading comma, so the
# first field can be matched like the rest.
_DELIMITER = "\x01"
_DELIMITED_REPLACEMENT = _DELIMITER.join(("", ",$1", ",$2", ",$3", "$4"))
_UNMATCHED, _BEFORE, _AFTER, _SOURCE, _OP_AND_TIME = range(5)

_COMPACT_NULL_FIELD_PATTERN = r',"\w+":null(?!\s)'
# Matches a null field regardless of formatting, except in JSON embedded in a string value.
_ANY_NULL_FIELD_PATTERN = r'"(?<![^\\]\\")\s*:\s*null'


def _concat_text(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))


def _render_string_field(name: Column | str, value: Column) -> Column:
    return _concat_text(',"', name, '":"', value, '"')


def _render_object_field(name: str, fields: Column) -> Column:
    return _concat_text(f',"{name}":{{', F.substr(fields, F.lit(2)), "}")


def _render_image(side: str, fields: Column, decimals: Column) -> Column:
    def replace_decimal(text: Column, decimal: Column) -> Column:
        encoded = _render_string_field(decimal["column_name"], decimal["packed"])
        decoded = _render_string_field(decimal["column_name"], decimal["plain"])
        replaced = F.when(text.contains(encoded), F.replace(text, encoded, decoded))
        return F.when(decimal["side"] == side, replaced).otherwise(text)

    rendered = _render_object_field(
        side, F.aggregate(decimals, fields, replace_decimal)
    )
    return F.when(F.col(side).isNull(), "").otherwise(rendered)


def _promote_source_field(
    output_name: str, source_fields: Column, field_name: str
) -> Column:
    value = F.col("source")[field_name]
    return F.when(
        source_fields.contains(_render_string_field(field_name, value)),
        _render_string_field(output_name, value),
    )


def rewrite_stock_payload(decimals: Column) -> Column:
    """Rewrite a parsed envelope as a business envelope, or null if the fast path does not apply.

    ``decimals`` lists the fields to replace: ``side``, ``column_name``, ``packed`` and ``plain``.
    """

    def build_envelope(segments: Column) -> Column:
        envelope = _concat_text(
            "{",
            segments[_OP_AND_TIME],
            _render_object_field("source", segments[_SOURCE]),
            _render_image("before", segments[_BEFORE], decimals),
            _render_image("after", segments[_AFTER], decimals),
            _promote_source_field("database", segments[_SOURCE], "db"),
            _promote_source_field("table", segments[_SOURCE], "table"),
            "}",
        )
        return F.when(segments[_UNMATCHED] == "", envelope)

    def reject_if_nulls_remain(json: Column) -> Column:
        return F.when(
            ~(json.contains("null") & json.rlike(_ANY_NULL_FIELD_PATTERN)), json
        )

    delimited = F.regexp_replace(
        F.regexp_replace("payload", _LAYOUT_PATTERN, _DELIMITED_REPLACEMENT),
        _COMPACT_NULL_FIELD_PATTERN,
        "",
    )
    return let(
        let(F.split(delimited, _DELIMITER), build_envelope), reject_if_nulls_remain
    )
