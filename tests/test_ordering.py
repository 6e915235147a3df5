import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators import ordering


def all_scans():
    value = F.col("value")
    return {
        "number": ordering.row_number(),
        "total": ordering.sum_preceding(value),
        "highest": ordering.max_preceding(value),
        "lowest": ordering.min_preceding(value),
        "latest": ordering.last_non_null_preceding(value),
        "following": ordering.next_row("value"),
    }


def brute_force_scans(values: list) -> list[tuple]:
    results = []
    for index in range(len(values)):
        preceding = [value for value in values[:index] if value is not None]
        aggregates = (
            (max(preceding), min(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        following = tuple(values[index + 1 : index + 2]) or None
        results.append((index + 1, sum(preceding), *aggregates, following))
    return results


@pytest.mark.parametrize("size", [0, 20, 2000])
@pytest.mark.parametrize("one_key", [False, True])
def test_sliced_windows_match_brute_force(spark, size, one_key):
    rng = random.Random(size)
    # Keep non-null values sparse so that some slices contain only nulls.
    rows = [
        (
            (
                "hot"
                if one_key
                else rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"])
            ),
            rng.choice([None, -(2**63), 0, 5, 2**63 - 1]),
            f'é"{index}',
            rng.randrange(-50, 50) if rng.random() < 0.01 or size < 100 else None,
        )
        for index in range(size)
    ]
    df = spark.createDataFrame(
        rows, "key STRING, major BIGINT, minor STRING, value INT"
    )
    windowed_df = ordering.with_sliced_windows(
        df, ["key"], ["major", "minor"], **all_scans()
    )

    groups, expected = {}, {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])):
        groups.setdefault(row[0], []).append(row)
    for group in groups.values():
        expected.update(
            zip(group, brute_force_scans([row[3] for row in group]), strict=True)
        )
    assert {row[:4]: row[4:] for row in windowed_df.collect()} == expected


def test_skewed_key_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    num_rows = 30_000
    df = spark.range(num_rows).selectExpr("1 AS key", "id AS place")
    numbered_df = ordering.with_sliced_windows(
        df, ["key"], ["place"], number=ordering.row_number()
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.bool_and(F.expr("number = place + 1")).alias("right"),
    )
    partition_stats = partition_stats_df.collect()
    assert all(partition.right for partition in partition_stats)
    assert max(partition.rows for partition in partition_stats) < num_rows / 4
