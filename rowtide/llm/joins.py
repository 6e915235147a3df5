"""Inner and left joins that tolerate heavily skewed join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.storage import materialize

# Broadcast threshold: the maximum number of 8-byte values in a broadcast lookup table.
BROADCAST_VALUES = 4_000_000
# Each salt bucket holds about 1 / _PIECES of all rows, so fewer than _PIECES keys are salted.
_PIECES = 100_000


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_values: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, broadcasting ``lookup`` if it is small and salting otherwise.

    ``lookup`` should already be materialized. Its size is estimated from ``row_values``, the number
    of numeric values per row, which defaults to the column count.
    """
    if lookup.count() * (row_values or len(lookup.columns)) <= BROADCAST_VALUES:
        return rows.join(F.broadcast(lookup), key, how)
    return _salted_join(materialize(rows), lookup, key, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to spread their distinct rows across tasks.

    ``rows`` should already be materialized because it is scanned more than once. Only the lookup
    rows for hot keys are replicated.
    """
    bucket_size = max(math.ceil(rows.count() / _PIECES), 1)
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / bucket_size).alias("_salts")
    )
    hot_keys_df = F.broadcast(materialize(salt_counts_df.filter("_salts > 1")))
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("_salt", row_salt).drop("_salts")
    )
    replicated_df = (
        lookup.join(hot_keys_df, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
