"""Recursive conversion of typed values to their JSON envelope representation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.binary import to_base64
from rowtide.functions.decimals import decimal_to_packed, decimal_to_plain
from rowtide.functions.times import utc_text, zoneless_to_millis

_SCALAR_CONVERTERS: dict[type, Callable[[Column], Column]] = {
    DecimalType: decimal_to_plain,
    BinaryType: to_base64,
    DateType: F.unix_date,
    TimestampNTZType: zoneless_to_millis,
    TimestampType: utc_text,
}


@dataclass(frozen=True)
class ValueStyle:
    """Serialization options that vary between envelope formats."""

    packed_decimals: bool = False
    keep_null_entries: bool = True


READABLE_STYLE = ValueStyle()


def _needs_conversion(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return any(_needs_conversion(field.dataType) for field in data_type)
        case ArrayType():
            return _needs_conversion(data_type.elementType)
        case _:
            return isinstance(data_type, (MapType, *_SCALAR_CONVERTERS))


def as_text(value: Column, data_type: DataType) -> Column:
    """Render an already JSON-safe value as a string, serializing nested types as JSON."""
    is_nested = isinstance(data_type, (StructType, ArrayType, MapType))
    return F.to_json(value) if is_nested else value.cast("string")


def to_json_safe(
    value: Column, data_type: DataType, style: ValueStyle = READABLE_STYLE
) -> Column:
    """Convert a value to JSON-safe types, preserving its structure and nulls.

    Decimals become plain or packed strings, binary becomes base64, dates become epoch days,
    TIMESTAMP_NTZ becomes epoch milliseconds, and TIMESTAMP becomes an ISO 8601 UTC string.
    Map keys are converted to strings.
    """
    if not _needs_conversion(data_type):
        return value
    match data_type:
        case StructType():
            fields = (
                to_json_safe(value[field.name], field.dataType, style).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: to_json_safe(item, data_type.elementType, style)
            )
        case MapType():
            return _map_to_json_safe(value, data_type, style)
        case DecimalType() if style.packed_decimals:
            return decimal_to_packed(value, data_type)
        case _:
            return _SCALAR_CONVERTERS[type(data_type)](value)


def _map_to_json_safe(entries: Column, data_type: MapType, style: ValueStyle) -> Column:
    key_type = data_type.keyType
    value_type = data_type.valueType
    if not style.keep_null_entries:
        entries = F.map_filter(entries, lambda _, value: value.isNotNull())
    entries = F.transform_values(
        entries, lambda _, value: to_json_safe(value, value_type, style)
    )
    return F.transform_keys(
        entries, lambda key, _: as_text(to_json_safe(key, key_type), key_type)
    )
