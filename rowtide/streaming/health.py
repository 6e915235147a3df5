"""Streaming feed health metrics: throughput, error rates and inactive channels.

Each job streams the multi-table log and stores its tables and checkpoint under its ``home``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import MINUTE_MS, millis_to_hour, period_index
from rowtide.operators.envelopes import (
    op_or_unknown,
    parse_envelopes,
    parse_envelope_metadata,
    payload_size_bytes,
    table_or_unknown,
    with_position,
)
from rowtide.operators.keys import with_business_key
from rowtide.sinks.tables import SnapshotTable, UpsertTable
from rowtide.streaming.aggregates import run_aggregate
from rowtide.streaming.runner import KEEP_RUNNING, Schedule


@dataclass(frozen=True)
class TableThroughput:
    """Count messages and bytes per table, operation and commit hour (capture hour if unknown)."""

    home: str

    def run(self, log: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        event_time_ms = F.expr("coalesce(commit_ms, unix_millis(captured_at))")
        counts_df = (
            with_position(parse_envelope_metadata(log))
            .groupBy(
                millis_to_hour(event_time_ms).alias("hour_start"),
                table_or_unknown().alias("table_name"),
                op_or_unknown().alias("op"),
            )
            .agg(
                F.count("*").alias("messages"),
                F.sum(payload_size_bytes()).alias("payload_bytes"),
            )
        )
        run_aggregate(counts_df, self._counts.commit, f"{self.home}/progress", schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._counts.read(spark)

    @property
    def _counts(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/counts", ("hour_start", "table_name", "op"))


@dataclass(frozen=True)
class ErrorAlerts:
    """Flag sliding windows of capture time in which the error key rate reaches a threshold.

    Tombstones are excluded because they get error keys by design. An alert is cleared if later
    records bring its window's error rate below the threshold.
    """

    home: str
    window_minutes: int = 60
    slide_minutes: int = 15
    min_records: int = 5
    min_error_share: float = 0.1

    def run(self, log: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        # Whether a key is an error does not depend on the key rules.
        keyed_df = with_business_key(
            parse_envelopes(log.filter("payload IS NOT NULL")), rules={}
        )
        window = F.window(
            "captured_at",
            f"{self.window_minutes} minutes",
            f"{self.slide_minutes} minutes",
        )
        alerts_df = (
            keyed_df.groupBy(window)
            .agg(
                F.count("*").alias("records"),
                F.expr("count_if(key_kind = 'error') AS errors"),
            )
            .selectExpr(
                "window.start AS window_start",
                "records",
                "errors",
                "errors / records AS error_share",
            )
            .filter(F.col("records") >= self.min_records)
            .filter(F.col("error_share") >= self.min_error_share)
        )
        run_aggregate(
            alerts_df,
            self._alerts.commit,
            f"{self.home}/progress",
            schedule,
            "complete",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._alerts.read(spark)

    @property
    def _alerts(self) -> SnapshotTable:
        return SnapshotTable(f"{self.home}/alerts")


@dataclass(frozen=True)
class SilentChannels:
    """Detect gaps longer than ``minutes`` in each channel's activity, measured in capture time.

    The state holds each channel's first and last capture time per tumbling window of that length.
    No such gap fits inside one window, so comparing consecutive windows finds them all, regardless
    of arrival order or record volume.
    """

    home: str
    minutes: int = 45

    def run(self, log: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        window_index = period_index(
            F.unix_millis("captured_at"), self.minutes * MINUTE_MS
        )
        # Keep records with a null channel, because they also advance the latest capture time.
        windows_df = log.groupBy("channel", window_index.alias("slot")).agg(
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
        run_aggregate(windows_df, self._store, f"{self.home}/progress", schedule)

    def read_open(self, spark: SparkSession) -> DataFrame:
        """Return the channels that are inactive as of the latest batch, and when each gap began."""
        inactive_df = self._status.read(spark).filter(
            "is_silent AND channel IS NOT NULL"
        )
        return inactive_df.selectExpr("channel", "last_at AS silent_from")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all gaps detected so far. Ongoing gaps have a null ``resumed_at``."""
        previous_last_at = F.lag("last_at").over(
            Window.partitionBy("channel").orderBy("slot")
        )
        closed_gaps_df = (
            self._slots.read(spark)
            .filter("channel IS NOT NULL")
            .select(
                "channel",
                previous_last_at.alias("silent_from"),
                F.col("first_at").alias("resumed_at"),
            )
            .filter(self._far_apart(F.col("silent_from"), F.col("resumed_at")))
        )
        return closed_gaps_df.unionByName(
            self.read_open(spark), allowMissingColumns=True
        )

    def _store(self, windows_df: DataFrame, batch_id: int) -> None:
        self._slots.commit(windows_df, batch_id)
        activity_df = windows_df.select("channel", "last_at")
        if batch_id > 0:
            previous_status_df = self._status.read(
                windows_df.sparkSession, batch_id - 1
            )
            activity_df = activity_df.unionByName(previous_status_df.drop("is_silent"))
        max_capture_time = activity_df.agg(F.max("last_at")).scalar()
        status_df = activity_df.groupBy("channel").agg(
            F.max("last_at").alias("last_at")
        )
        is_silent = self._far_apart(F.col("last_at"), max_capture_time)
        self._status.commit(status_df.withColumn("is_silent", is_silent), batch_id)

    def _far_apart(self, start_time: Column, end_time: Column) -> Column:
        return (
            F.unix_micros(end_time) - F.unix_micros(start_time)
            > self.minutes * MINUTE_MS * 1000
        )

    @property
    def _slots(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/slots", ("channel", "slot"))

    @property
    def _status(self) -> SnapshotTable:
        return SnapshotTable(f"{self.home}/status")
