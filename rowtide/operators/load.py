"""Load distribution of the change feed by key, partition and hour."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.hashing import murmur2
from rowtide.functions.times import HOUR_MS, day_of, period_index
from rowtide.operators.envelopes import payload_size_bytes, with_position
from rowtide.storage import materialize

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_key_volumes(keyed_df: DataFrame) -> DataFrame:
    """Compute the total ``messages`` and ``payload_bytes`` per key."""
    return keyed_df.groupBy("msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(payload_size_bytes()).alias("payload_bytes"),
    )


def hot_keys(keyed_df: DataFrame, total_records: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` keys by message count, with rank (``place``) and ``share`` of the total.

    The caller supplies ``total_records``, since a stored log can be counted without parsing payloads.
    """
    sort_order = (F.desc("messages"), F.asc("msg_key"))
    top_keys = compute_key_volumes(keyed_df).orderBy(*sort_order).limit(top_n)
    return top_keys.select(
        "msg_key",
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "messages",
        "payload_bytes",
        (F.col("messages") / total_records).alias("share"),
    )


def simulate_partition_growth(
    keyed_df: DataFrame, old_partitions: int, new_partitions: int
) -> DataFrame:
    """Compute key counts and load per (old, new) partition pair when a topic gains partitions.

    Keys that change partition (``moves``) lose ordering between their earlier and later messages.
    """
    hashed_df = compute_key_volumes(keyed_df).withColumn(
        "hash", murmur2(F.col("msg_key").cast("binary"))
    )
    return (
        hashed_df.groupBy(
            (F.col("hash") % old_partitions).cast("int").alias("old_partition"),
            (F.col("hash") % new_partitions).cast("int").alias("new_partition"),
        )
        .agg(
            F.count("*").alias("distinct_keys"),
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .withColumn("moves", F.expr("old_partition != new_partition"))
    )


def compute_lag_quantiles(parsed_df: DataFrame, database: str) -> DataFrame:
    """Compute the max, p50, p95 and p99 commit-to-capture lag per table and day."""
    lags = (
        with_position(parsed_df)
        .filter(F.col("source.db") == database)
        .filter("source.table != '' AND commit_ms IS NOT NULL")
        .withColumn("lag", F.expr("unix_millis(captured_at) - commit_ms"))
    )
    return lags.groupBy(
        F.col("source.table").alias("table_name"), day_of("captured_at").alias("day")
    ).agg(
        F.count("*").alias("records"),
        F.max("lag").alias("max_ms"),
        *(
            F.percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)[
                index
            ].alias(name)
            for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ),
    )


def count_records_by_hour(log: DataFrame) -> DataFrame:
    """Count ``records`` per ``channel`` and ``hour_no`` (capture time in hours since the epoch)."""
    hour_no = period_index(F.unix_millis("captured_at"), HOUR_MS)
    return (
        log.filter("channel IS NOT NULL")
        .groupBy("channel", hour_no.alias("hour_no"))
        .agg(F.count("*").alias("records"))
    )


def with_calendar_columns(hourly_df: DataFrame) -> DataFrame:
    """Derive ``hour_start``, ``hour_of_day`` and ``weekday`` (Monday = 0) from ``hour_no``."""
    hour_start = F.timestamp_millis(F.col("hour_no").cast("bigint") * HOUR_MS)
    return hourly_df.withColumns(
        {
            "hour_start": hour_start,
            "hour_of_day": F.expr("pmod(hour_no, 24)"),
            "weekday": F.weekday(day_of(hour_start)),
        }
    )


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill the output of ``count_records_by_hour`` and add calendar columns.

    Each channel gets all 24 hours of every day on which any channel has records.
    """
    active_days = counts.selectExpr("collect_set(floor(hour_no / 24))").scalar()
    time_spine = (
        counts.select("channel")
        .distinct()
        .withColumn("days", active_days)
        .selectExpr("channel", "explode_outer(days) AS day_no")
        .selectExpr(
            "channel", "explode(sequence(24 * day_no, 24 * day_no + 23)) AS hour_no"
        )
    )
    return with_calendar_columns(
        time_spine.join(counts, ["channel", "hour_no"], "left").fillna(0, ["records"])
    )


def seasonal_window() -> WindowSpec:
    """Return a window partitioned by channel, hour of day and weekday versus weekend."""
    return Window.partitionBy("channel", "hour_of_day", F.col("weekday") >= 5)


def detect_volume_anomalies(log: DataFrame, tolerance: float) -> DataFrame:
    """Find hours in which a channel's record count is an outlier within its ``seasonal_window``.

    An hour is flagged if it differs from the median count (``usual``) by more than ``tolerance``
    times the median absolute deviation (``spread``). Using medians prevents a spike or outage from
    skewing its own baseline.
    """
    deviation = F.abs(F.col("records") - F.col("usual"))
    return (
        fill_missing_hours(materialize(count_records_by_hour(log)))
        .withColumn("usual", F.percentile("records", 0.5).over(seasonal_window()))
        .withColumn("spread", F.percentile(deviation, 0.5).over(seasonal_window()))
        .filter(deviation > tolerance * F.greatest("spread", F.lit(1)))
        .select("channel", "hour_start", "records", "usual", "spread")
    )
