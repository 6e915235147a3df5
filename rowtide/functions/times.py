"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Start of the years 1 and 10000, in epoch milliseconds.
YEAR_1_MS = -62_135_596_800_000
YEAR_10000_MS = 253_402_300_800_000

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms(instant: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    if instant.tzinfo is None:
        raise ValueError(f"{instant} needs a time zone")
    return round(instant.timestamp() * 1000)


def period_index(millis: Column, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and ``millis``."""
    return F.floor(millis / period_ms)


def millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(period_index(millis, DAY_MS).cast("int"))


def day_of(timestamp: Column | str) -> Column:
    return millis_to_date(F.unix_millis(timestamp))


def millis_to_hour(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the hour."""
    return F.timestamp_millis(period_index(millis, HOUR_MS) * HOUR_MS)


def truncate_to_week(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def zoneless_to_millis(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds, rounding down."""
    seconds = (timestamp - F.expr(_NTZ_EPOCH_SQL)).cast("decimal(19,6)")
    return F.floor(seconds * 1000).cast("bigint")


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_NTZ_EPOCH_SQL) + F.expr("INTERVAL '0.000001' SECOND") * micros


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, such as ``2025-03-08T04:42:30.5Z``.

    Seconds are always included, and fractional seconds have no trailing zeros.
    """
    utc_string = micros_to_timestamp_ntz(F.unix_micros(timestamp)).cast("string")
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))
