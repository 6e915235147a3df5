"""Encoding and validation of standard padded base64."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_base64(data: Column) -> Column:
    """Encode as single-line base64. Spark's built-in function wraps lines at 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def is_base64(text: Column) -> Column:
    """Check whether ``text`` is standard padded base64. An empty string is valid (zero bytes)."""
    return (F.length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
