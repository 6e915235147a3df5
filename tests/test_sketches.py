"""Tests that sketch estimates match exact results within their error bounds."""

import math
from datetime import date

import pytest

from rowtide.operators import sketches
from rowtide.plans import audits, keys
from rowtide.plans.sql import prepend_shared_terms
from rowtide.storage import materialize
from tests.helpers import run_sql


def exact(data_dir: str, query: str) -> dict[tuple, tuple]:
    """Run a reference query and map each row's first two columns to its remaining columns."""
    rows = [
        tuple(row.values())
        for row in run_sql(data_dir, prepend_shared_terms(query)).to_pylist()
    ]
    return {row[:2]: row[2:] for row in rows}


def test_distinct_keys(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT grain, period, count(*), count(DISTINCT msg_key) FROM (
               SELECT unnest(['day', 'week', 'all']) AS grain, msg_key, unnest([
                   captured_day, date_trunc('week', captured_day)::DATE,
                   (SELECT min(captured_day) FROM keyed)]) AS period
               FROM keyed) GROUP BY 1, 2""",
    )
    for row in keys.approx_distinct_keys(spark, data_dir).collect():
        message_count, distinct_count = expected.pop((row.grain, row.period_start))
        assert row.messages == message_count
        assert row.distinct_keys == pytest.approx(distinct_count, rel=0.03, abs=2)
    assert not expected


def test_lag_quantiles(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT table_name, captured_day,
               list_sort(list(epoch_us(captured_at) // 1000 - commit_ms))
           FROM envelopes WHERE db_name = 'crm' AND table_name != '' AND commit_ms IS NOT NULL
           GROUP BY 1, 2""",
    )
    for row in audits.approx_lag_quantiles(spark, data_dir).collect():
        (lags,) = expected.pop((row.table_name, row.day))
        assert (row.records, row.max_ms) == (len(lags), lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            assert (
                estimate
                in lags[min_rank - 1 : math.ceil((quantile + 0.005) * len(lags))]
            )
    assert not expected


def assert_heavy_keys(actual_df, expected: dict[tuple, tuple]) -> None:
    for row in actual_df.collect():
        message_count, daily_total = expected.pop((row.day, row.msg_key))
        assert row.day_messages == daily_total
        assert message_count >= 0.005 * daily_total
        assert abs(row.messages - message_count) <= 0.0025 * daily_total
    assert all(
        message_count < 0.01 * daily_total
        for message_count, daily_total in expected.values()
    )


def test_heavy_hitters(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT captured_day, msg_key, count(*),
               (sum(count(*)) OVER (PARTITION BY captured_day))::BIGINT FROM keyed GROUP BY 1, 2""",
    )
    assert_heavy_keys(keys.approx_heavy_keys(spark, data_dir), expected)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    keyed_df = spark.range(200_000).selectExpr(
        "TIMESTAMP '2025-03-03 12:00:00Z' AS captured_at",
        """CASE WHEN id % 100 = 0 THEN 'just heavy' WHEN id % 250 = 1 THEN 'light'
                WHEN id % 3 = 0 THEN 'dominant' ELSE string(id) END AS msg_key""",
    )
    counts = keyed_df.groupBy("msg_key").count().filter("count > 1").collect()
    expected = {(date(2025, 3, 3), key): (count, 200_000) for key, count in counts}
    assert_heavy_keys(
        sketches.find_heavy_hitters(keyed_df, share=0.01, tolerance=0.001), expected
    )


def test_key_day_index(spark, data_dir):
    key_days = exact(
        data_dir, "SELECT DISTINCT entity_key, captured_day FROM row_changes"
    )
    lookup_keys = exact(
        data_dir,
        "SELECT entity_key FROM row_changes WHERE table_name = 'crm_student' AND op = 'd'",
    )
    expected = {(key, day) for key, day in key_days if (key,) in lookup_keys}
    actual = [tuple(row) for row in keys.key_day_index(spark, data_dir).collect()]
    negative_count = len(lookup_keys) * len({day for _, day in key_days}) - len(
        expected
    )
    assert expected <= set(actual)
    assert (
        len(actual) == len(set(actual)) <= len(expected) + max(5, 0.02 * negative_count)
    )


def test_key_index_pages_large_days_with_low_false_positive_rate(spark):
    key_days = spark.range(50_000).selectExpr(
        "date_from_unix_date(int(id % 100 = 0)) AS day", "string(id) AS entity_key"
    )
    index = materialize(sketches.build_key_index(key_days, "day"))
    assert index.selectExpr("max(size(words))").first()[0] <= sketches.WORDS_PER_PAGE
    assert index.count() > 2
    matches = sketches.look_up_keys(index, key_days, "day").select(key_days.columns)
    assert key_days.exceptAll(matches).isEmpty()
    absent_keys = spark.range(20_000).selectExpr("'other_' || id AS entity_key")
    assert sketches.look_up_keys(index, absent_keys, "day").count() < 0.005 * 2 * 20_000
