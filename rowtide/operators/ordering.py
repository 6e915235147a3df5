"""Window functions that stay parallel under key skew.

A regular window sends all rows for a key to one task. ``with_sliced_windows`` range-partitions hot
keys into slices, evaluates the window within each slice, and merges in summaries of the key's other
slices. Slice boundaries come from a sample, which affects load balancing but never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.expressions import typed_literal

_SLICES_PER_TASK = 2
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 64
_SLICE_COLUMNS = ["_hash", "_key", "_slice"]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` is applied to the values within a slice and again to the slice summaries. ``summarize``
    aggregates a slice's values, given their sort key. ``merge`` combines the within-slice result
    with the result over the other slices, which is null if there are none.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(value: Column, start: int = 0) -> SlicedWindowFunction:
    """Compute ``start`` plus the running sum over the key's preceding rows."""
    zero = F.lit(0)
    return SlicedWindowFunction(
        value,
        _over_preceding_rows(F.sum),
        lambda values, _: F.sum(values),
        lambda local_sum, prefix_sum: F.coalesce(local_sum, zero)
        + F.coalesce(prefix_sum, zero)
        + start,
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each key, as a bigint."""
    return sum_preceding(F.lit(1), start=1)


def max_preceding(value: Column) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value, _over_preceding_rows(F.max), lambda values, _: F.max(values), F.greatest
    )


def min_preceding(value: Column) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value, _over_preceding_rows(F.min), lambda values, _: F.min(values), F.least
    )


def last_non_null_preceding(value: Column) -> SlicedWindowFunction:
    """Get the last non-null value among the key's preceding rows."""
    return SlicedWindowFunction(
        value,
        _over_preceding_rows(lambda values: F.last(values, ignorenulls=True)),
        lambda values, order: F.max_by(values, F.when(values.isNotNull(), order)),
        F.coalesce,
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Get ``columns`` from the key's next row as a struct, or null for the last row."""
    return SlicedWindowFunction(
        F.struct(*columns),
        lambda values, window: F.lead(values).over(window),
        F.min_by,
        F.coalesce,
    )


def with_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must name integer or string columns that uniquely identify a row within its key.
    ``rows`` is scanned several times, so pass a materialized or cached DataFrame.
    """
    key = F.struct(*keys)
    keyed_df = rows.withColumns({"_key": key, "_hash": F.xxhash64(key)})
    sort_key = F.struct("_hash", *order)
    boundaries = _compute_slice_boundaries(keyed_df, sort_key, order)
    is_hot_key = F.col("_hash").isin(
        sorted({boundary["_hash"] for boundary in boundaries})
    )
    sort_key_type = keyed_df.select(sort_key).schema[0].dataType.simpleString()
    slice_index = _bisect_right(
        typed_literal(boundaries, f"ARRAY<{sort_key_type}>"), len(boundaries), sort_key
    )
    sliced_df = keyed_df.withColumn(
        "_slice", F.when(is_hot_key, slice_index).otherwise(0)
    )

    slice_window = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*order)
    within_slice_df = sliced_df.withColumns(
        {
            name: func.over(func.value, slice_window)
            for name, func in window_funcs.items()
        }
    )
    merged_columns = (
        func.merge(F.col(name), F.col("_outside")[name]).alias(name)
        for name, func in window_funcs.items()
    )
    # The join keys match the window's partition keys, which avoids a second shuffle.
    cross_slice_df = _aggregate_across_slices(
        sliced_df.filter(is_hot_key), order, window_funcs
    )
    return within_slice_df.join(cross_slice_df, _SLICE_COLUMNS, "left").select(
        *rows.columns, *merged_columns
    )


def _aggregate_across_slices(
    sliced_df: DataFrame,
    order: Sequence[str],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Return one row per slice, with the results over the key's other slices in ``_outside``."""
    summaries = sliced_df.groupBy(*_SLICE_COLUMNS).agg(
        *(
            func.summarize(func.value, F.struct(*order)).alias(name)
            for name, func in window_funcs.items()
        )
    )
    window = Window.partitionBy("_hash", "_key").orderBy("_slice")
    results = (
        func.over(F.col(name), window).alias(name)
        for name, func in window_funcs.items()
    )
    return summaries.select(*_SLICE_COLUMNS, F.struct(*results).alias("_outside"))


def _compute_slice_boundaries(
    keyed_df: DataFrame, sort_key: Column, order: Sequence[str]
) -> list[dict]:
    """Return up to roughly ``_MAX_SLICES`` sorted boundaries that split hot keys evenly."""
    spark = keyed_df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sample_size = min(num_tasks * _SLICES_PER_TASK, _MAX_SLICES) * _SAMPLES_PER_SLICE
    sample_df = keyed_df.sample(
        fraction=sample_size / max(keyed_df.count(), sample_size), seed=0
    )
    rank = F.row_number().over(Window.partitionBy("_hash").orderBy(*order))
    boundaries = sample_df.select(sort_key.alias("place"), rank.alias("rank")).filter(
        F.col("rank") % _SAMPLES_PER_SLICE == 0
    )
    return json.loads(
        boundaries.agg(F.to_json(F.sort_array(F.collect_list("place")))).first()[0]
    )


def _bisect_right(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``size`` using binary search."""
    steps = [2**bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(
        typed_literal(steps, "ARRAY<INT>"),
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
