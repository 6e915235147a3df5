"""Compact daily sketches and Bloom filters for querying keys without rescanning the log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import day_of, truncate_to_week
from rowtide.storage import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# For a frequent-items sketch tracking n items, the count error is at most this factor * input size / n.
_FREQUENT_ITEMS_ERROR = 3.5

# Six bits per key, averaging at most three keys per 64-bit word, gives about 0.2% false positives.
_BITS_PER_KEY = 6
_KEYS_PER_WORD = 3
WORDS_PER_PAGE = 2**12


def build_daily_key_sketches(keyed_df: DataFrame) -> DataFrame:
    """Compute an exact ``messages`` count and a mergeable HLL ``sketch`` of keys per capture day."""
    return keyed_df.groupBy(day_of("captured_at").alias("day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg(F.xxhash64("msg_key"), _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_keys_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per day, per week and overall from ``build_daily_key_sketches``."""
    periods_df = sketches_df.withColumn(
        "monday", truncate_to_week(F.col("day"))
    ).selectExpr(
        "*", "stack(3, 'day', day, 'week', monday, 'all', NULL) AS (grain, period)"
    )
    return (
        periods_df.groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(day)) AS period_start"),
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
        .drop("period")
    )


def find_heavy_hitters(
    keyed_df: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Find keys with at least ``share`` of a day's messages, using one bounded-size sketch per day.

    The count error is at most ``tolerance`` times the day's message count, so keys with a share as
    low as ``share - 2 * tolerance`` may also be reported.
    """
    threshold = share - tolerance
    if not 0 < tolerance < threshold:
        raise ValueError("the tolerance must be positive and below half of the share")
    num_candidates = math.ceil(1 / (threshold - tolerance))
    max_items_tracked = max(
        num_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    )
    daily_top_k_df = keyed_df.groupBy(day_of("captured_at").alias("day")).agg(
        F.expr(
            f"approx_top_k(msg_key, {num_candidates}, {max_items_tracked}) AS leaders"
        ),
        F.count("*").alias("day_messages"),
    )
    return daily_top_k_df.selectExpr(
        "day", "inline(leaders) AS (msg_key, messages)", "day_messages"
    ).filter(F.col("messages") >= threshold * F.col("day_messages"))


def _key_bitmask() -> Column:
    # A bigint shift uses only the lowest six bits of the shift amount.
    bit_positions = (
        f"int(shiftright(xxhash64('bits', entity_key), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def build_key_index(occurrences_df: DataFrame, partition_col: str) -> DataFrame:
    """Build one Bloom filter over ``entity_key`` per value of ``partition_col``, such as a day.

    Each filter is sized for its key count and stored as a dense array of ``words``. Filters larger
    than ``WORDS_PER_PAGE`` are split across rows so that no task holds an entire large filter.
    """
    distinct_keys_df = materialize(
        occurrences_df.select(partition_col, "entity_key").distinct()
    )
    min_words_sql = f"greatest(count(*) / {_KEYS_PER_WORD}, 1)"
    sizes_df = distinct_keys_df.groupBy(partition_col).agg(
        F.expr(f"shiftleft(1L, int(ceil(log2({min_words_sql})))) AS word_count")
    )
    sparse_pages_df = (
        _with_bloom_position(
            distinct_keys_df.join(materialize(sizes_df), partition_col)
        )
        .groupBy(partition_col, "word_count", "page", "slot")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(partition_col, "word_count", "page")
        .agg(F.expr("sort_array(collect_list(struct(slot, bits))) AS filled"))
    )
    gap_sql = "word.slot - coalesce(get(filled, i - 1).slot, -1) - 1"
    dense_words_sql = f"flatten(transform(filled, (word, i) -> array_repeat(0L, {gap_sql}) || array(word.bits)))"
    return sparse_pages_df.selectExpr(
        partition_col, "word_count", "page", f"{dense_words_sql} AS words"
    )


def look_up_keys(
    index_df: DataFrame, keys_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return every partition that contains each ``entity_key``, plus occasional false positives.

    Filter sizes are powers of two, so each key needs at most 63 page lookups regardless of the
    partition count. An equi-join fetches the pages, and one word in each is probed by position.
    """
    filter_sizes = index_df.agg(F.collect_set("word_count")).scalar()
    probes_df = (
        keys_df.select("entity_key")
        .distinct()
        .withColumn("sizes", filter_sizes)
        .select("entity_key", F.explode_outer("sizes").alias("word_count"))
    )
    return (
        _with_bloom_position(probes_df)
        .join(index_df, ["word_count", "page"])
        .filter("get(words, slot) & bits = bits")
        .select("entity_key", partition_col)
    )


def _with_bloom_position(keys_df: DataFrame) -> DataFrame:
    """Add each key's ``page``, ``slot`` in that page and ``bits`` mask, given the ``word_count``."""
    word_index_sql = "pmod(xxhash64(entity_key), word_count)"
    return keys_df.withColumns(
        {
            "page": F.expr(f"{word_index_sql} DIV {WORDS_PER_PAGE}"),
            "slot": F.expr(f"int({word_index_sql} % {WORDS_PER_PAGE})"),
            "bits": _key_bitmask(),
        }
    )
