"""Maintain replicas of a typed table by applying its change records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.changes import change_records, check_typed
from rowtide.operators.snapshots import (
    changes_to_states,
    get_latest_states,
    snapshot_to_states,
)
from rowtide.sinks.batches import commit_batch
from rowtide.sinks.tables import UpsertTable
from rowtide.streaming.runner import KEEP_RUNNING, Schedule, run_stream


@dataclass(frozen=True)
class _TableReplica:
    """The latest row states of one source table, stored under ``home``.

    Upserts keep the state with the highest source position and retain deleted rows, so replays,
    stale changes and repeated loads have no effect.
    """

    home: str
    database: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``row_id``, ``image``, ``is_deleted`` and ``last_offset`` for every row seen."""
        return self._rows.read(spark).drop("precedence")

    def _newest_states(self, records: DataFrame) -> DataFrame:
        valid_df = change_records(check_typed(records, self.database, self.table))
        return get_latest_states(changes_to_states(valid_df))

    @property
    def _rows(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/rows", ("row_id",), precedence="precedence")


class BatchReplica(_TableReplica):
    """A replica initialized from a snapshot and updated by incremental loads in any order."""

    def start_from(self, snapshot: DataFrame) -> None:
        self._commit(snapshot_to_states(snapshot))

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch of typed records. On failure, the previous version remains readable."""
        self._commit(self._newest_states(records))

    def _commit(self, states_df: DataFrame) -> None:
        self._rows.commit(
            states_df, self._rows.latest_version(states_df.sparkSession) + 1
        )


class StreamingReplica(_TableReplica):
    """A replica with soft deletes, updated from a stream of typed records."""

    def run(self, records: DataFrame, schedule: Schedule = KEEP_RUNNING) -> None:
        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._rows.commit(self._newest_states(batch_df), batch_id)
            invalid_df = check_typed(batch_df, self.database, self.table).filter(
                "reason IS NOT NULL"
            )
            commit_batch(
                invalid_df.select(*batch_df.columns, "reason"), self._unusable, batch_id
            )

        run_stream(records, apply_batch, f"{self.home}/progress", schedule)

    def read_unusable(self, spark: SparkSession) -> DataFrame:
        """Return the records that failed validation, each with its rejection ``reason``."""
        return spark.read.parquet(self._unusable)

    @property
    def _unusable(self) -> str:
        return f"{self.home}/unusable"
