"""Lossless parsing and editing of JSON with an unknown schema.

Spark's JSON readers parse fractional numbers as doubles: ``1.50`` becomes ``1.5`` and long values
lose precision. ``-0`` also loses its sign. To preserve these numbers, they are *escaped* as
marker-prefixed strings before parsing and unescaped afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.expressions import bind

# Standard JSON only, with no limit on the length of a number or string.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"

# Unicode noncharacters, reserved for internal use. _ESCAPE is appended to any _MARK already in
# the input, so that no string can be mistaken for an escaped number.
_MARK = "\ufdd0"
_SEAL = "\ufdd0\ufdd1"
_ESCAPE = "\ufdd2"
_ESCAPED_MARKER_PATTERN = "u[fF][dD][dD]0"
_NEXT_MARKER_PATTERN = rf"\G((?:[^\\{_MARK}]+|\\(?!{_ESCAPED_MARKER_PATTERN}).)*+(?:{_MARK}|\\{_ESCAPED_MARKER_PATTERN}))"

# Possessive quantifiers avoid recursion in Java's regex engine, so inputs of any length are safe.
STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
# Matches an object with no nested objects and captures its fields. Braces in strings are rare.
FLAT_OBJECT_PATTERN = rf'\{{([^{{}}]*|(?:[^{{}}"]+|{STRING_PATTERN})*+)\}}'

_SAFE_INTEGER_PATTERN = r"(?!-0)-?[0-9]{1,38}+(?![0-9.eE])"
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]+|{STRING_PATTERN}|{_SAFE_INTEGER_PATTERN})*+)({NUMBER_PATTERN})'
)
_ESCAPED_NUMBER_PATTERN = rf'"{_SEAL}({NUMBER_PATTERN})"|\A{_SEAL}({NUMBER_PATTERN})\z'
_FRACTION_END_PATTERN = r"[.eE](?<=[0-9].)[-+0-9]++\s*+[,}\]]"
_NEGATIVE_ZERO_PATTERN = r"-0\s*+[,}\]]"

# Skips string literals, then matches an object's leading null fields or one later null field.
_NULL_FIELD_PATTERN = rf"{STRING_PATTERN}:null"
_NEXT_NULL_FIELDS_PATTERN = rf'\G((?:[^",]+|,?+{STRING_PATTERN}(?!:null)|,(?!"))*+)(?:,{_NULL_FIELD_PATTERN}|(?:{_NULL_FIELD_PATTERN},?+)++)'


def parse_fields(json: Column, fields: str) -> Column:
    """Parse a JSON object's ``fields`` into a struct with a ``_misfit`` corrupt-record field.

    ``_misfit`` holds the raw input if it is malformed or does not match the schema.
    """
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_misfit"}
    return F.from_json(json, f"{fields}, _misfit STRING", options)


def may_contain_negative_zero(json: Column) -> Column:
    return json.contains("-0") & json.rlike(_NEGATIVE_ZERO_PATTERN)


def _may_contain_marker(json: Column) -> Column:
    return json.contains(_MARK) | (
        json.contains("\\u") & json.rlike(_ESCAPED_MARKER_PATTERN)
    )


def escape_numbers(json: Column) -> Column:
    """Escape all fractional numbers, ``-0`` and integers over 38 digits in valid JSON."""
    escaped = F.when(
        _may_contain_marker(json),
        F.regexp_replace(json, _NEXT_MARKER_PATTERN, f"$1{_ESCAPE}"),
    )
    return F.regexp_replace(
        escaped.otherwise(json), _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_SEAL}$2"'
    )


def escape_numbers_if_needed(json: Column) -> Column:
    """Like ``escape_numbers``, but with a cheap check to skip inputs that need no escaping."""
    needs_escaping = (
        json.rlike(_FRACTION_END_PATTERN)
        | may_contain_negative_zero(json)
        | _may_contain_marker(json)
    )
    return F.when(needs_escaping, escape_numbers(json)).otherwise(json)


def unescape_numbers(text: Column) -> Column:
    """Restore escaped numbers in reserialized JSON or in a single extracted field value."""
    unescape_numbers_sql = (
        f"regexp_replace(arg.text, r'{_ESCAPED_NUMBER_PATTERN}', '$1$2')"
    )
    unescape_all_sql = f"replace({unescape_numbers_sql}, '{_MARK}{_ESCAPE}', '{_MARK}')"
    return bind(
        f"if(contains(arg.text, '{_MARK}'), {unescape_all_sql}, arg.text)", text=text
    )


def drop_null_members(compact_json: Column) -> Column:
    """Remove null fields at any depth from minified JSON. Null array elements are preserved."""
    return F.regexp_replace(compact_json, _NEXT_NULL_FIELDS_PATTERN, "$1")


def quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal, or as JSON ``null`` if it is null."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_object(**members: Column) -> Column:
    """Build a JSON object from already serialized values, omitting those that are SQL null."""
    pairs = (F.concat(F.lit(f'"{name}":'), value) for name, value in members.items())
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (array, boolean, number, object or string), or null for null."""
    return bind(
        """CASE arg.type
             WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
             ELSE if(arg.type != 'VOID', 'number', NULL)
           END""",
        type=F.substring_index(F.schema_of_variant(value), "<", 1),
    )


def as_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, or null if invalid or out of range."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))
