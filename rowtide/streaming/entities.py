"""Streaming consumers that track each entity across all of its source tables.

They read a stream of row changes with an ``entity_key``, such as that of a ``DeduplicatedLog``, and
store their tables and checkpoints under ``home``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import MINUTE_MS, period_index
from rowtide.operators.changes import source_order
from rowtide.sinks.tables import UpsertTable
from rowtide.streaming.aggregates import run_aggregate
from rowtide.streaming.runner import KEEP_RUNNING, Schedule


@dataclass(frozen=True)
class EntityState:
    """A running summary per key. Late changes are counted but never overwrite a newer change."""

    home: str

    def run(self, changes: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        """Aggregate each micro-batch into the state and upsert the updated summaries."""
        change_info = F.expr(
            "struct(table_name AS last_table, op AS last_op, log_offset AS last_offset)"
        )
        summaries = changes.groupBy("entity_key").agg(
            F.count("*").alias("changes"),
            F.expr("count_if(op = 'c') AS creates"),
            F.expr("count_if(op = 'u') AS updates"),
            F.expr("count_if(op = 'd') AS deletes"),
            F.expr("bigint(size(collect_set(table_name))) AS source_tables"),
            F.max_by(change_info, source_order()).alias("last"),
        )
        flattened_df = summaries.select("*", "last.*").drop("last")
        run_aggregate(
            flattened_df, self._summaries.commit, f"{self.home}/progress", schedule
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._summaries.read(spark)

    @property
    def _summaries(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/summaries", ("entity_key",))


@dataclass(frozen=True)
class EntitySessions:
    """Sessionize each key's changes, splitting on commit time gaps longer than ``gap_minutes``.

    State holds one summary per key and slot, a tumbling window of ``gap_minutes``. A session gap
    cannot fit within a slot, so each session is a sequence of adjacent slots. A late change updates
    only its own slot, which may merge two sessions. Even a hot key's state is bounded by the number
    of elapsed slots.
    """

    home: str
    gap_minutes: int = 30

    def run(self, changes: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        slots = (
            changes.filter("commit_ms IS NOT NULL")
            .groupBy(
                "entity_key",
                period_index(F.col("commit_ms"), self._gap_ms).alias("slot"),
            )
            .agg(
                F.min("commit_ms").alias("start_ms"),
                F.max("commit_ms").alias("end_ms"),
                F.count("*").alias("changes"),
                F.collect_set("table_name").alias("tables"),
            )
        )
        run_aggregate(slots, self._slots.commit, f"{self.home}/progress", schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the sessions as of the latest batch, including those that are still open."""
        entity_window = Window.partitionBy("entity_key").orderBy("slot")
        idle_ms = F.col("start_ms") - F.lag("end_ms").over(entity_window)
        tables = F.array_distinct(F.flatten(F.collect_set("tables")))
        return (
            self._slots.read(spark)
            .withColumn("opens_session", idle_ms > self._gap_ms)
            .withColumn("session", F.count_if("opens_session").over(entity_window))
            .groupBy("entity_key", "session")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("changes").alias("changes"),
                F.size(tables).cast("bigint").alias("source_tables"),
            )
            .drop("session")
        )

    @property
    def _gap_ms(self) -> int:
        return self.gap_minutes * MINUTE_MS

    @property
    def _slots(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/slots", ("entity_key", "slot"))
