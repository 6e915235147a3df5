"""Deduplicate an at-least-once stream so that each source change appears exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators.changes import DEDUP_KEY_COLUMNS, deduplicate_changes
from rowtide.sinks.batches import commit_batch
from rowtide.sources.files import FileSource
from rowtide.storage import cached, exists
from rowtide.streaming.runner import (
    KEEP_RUNNING,
    Schedule,
    Stream,
    claim_outputs,
    run_stream,
)
from rowtide.streaming.segments import SegmentedRowStore, collect_affected_segments

_LOG_FILES_PER_SEGMENT = 256
_SMALL_LOG_FILE_COUNT = 200


@dataclass(frozen=True)
class SeenChanges:
    """Deduplication state: the row key, source position and first offset of each emitted change.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, even though replays may
    differ from the original, and would hold the full history in executor state. This state is kept
    in shared storage by source log file, so a batch reads only the segments for its own log files.
    """

    path: str

    def unseen(self, changes: DataFrame) -> DataFrame:
        """Return the changes in a batch that have not already been seen at a different offset.

        A record never matches its own entry, so retrying after ``add`` returns the same result.
        """
        spark = changes.sparkSession
        if not exists(spark, self.path):
            return changes
        seen_df = SegmentedRowStore(self.path).read(
            spark,
            collect_affected_segments(changes, self._segment_no()),
            self._entries(changes).schema,
        )
        if seen_df is None:
            return changes
        # A typical batch references few log files, so filtering on them skips most of a segment.
        log_files = changes.select("file_no").distinct().take(_SMALL_LOG_FILE_COUNT + 1)
        if len(log_files) <= _SMALL_LOG_FILE_COUNT:
            seen_df = seen_df.filter(
                F.col("file_no").isin([row.file_no for row in log_files])
            )
        key_condition = " AND ".join(
            f"new.{name} = seen.{name}" for name in DEDUP_KEY_COLUMNS
        )
        is_replay = F.expr(f"{key_condition} AND new.log_offset != seen.log_offset")
        return changes.alias("new").join(seen_df.alias("seen"), is_replay, "left_anti")

    def add(self, changes: DataFrame) -> None:
        SegmentedRowStore(self.path).append(self._entries(changes), self._segment_no())

    @staticmethod
    def _entries(changes: DataFrame) -> DataFrame:
        return changes.select(*DEDUP_KEY_COLUMNS, "log_offset")

    @staticmethod
    def _segment_no() -> Column:
        return F.expr(f"file_no div {_LOG_FILES_PER_SEGMENT}")


@dataclass(frozen=True)
class DeduplicatedLog:
    """A change log with replays removed, however late they arrive. Other jobs can stream it."""

    home: str

    def run(
        self,
        records: Stream,
        schedule: Schedule = KEEP_RUNNING,
        after_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Append the first occurrence of each change in an ordered stream of change records."""
        dedup_store = SeenChanges(f"{self.home}/seen")

        def append_new_changes(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                deduplicate_changes(batch_df).select(*batch_df.columns)
            ) as changes_df:
                new_changes_df = dedup_store.unseen(changes_df)
                commit_batch(new_changes_df, self._changes, batch_id)
                dedup_store.add(new_changes_df)
            after_batch()

        run_stream(
            records, append_new_changes, self._claim(records.sparkSession), schedule
        )

    def run_with(
        self,
        consumer: Callable[[DataFrame, Schedule], None],
        records: Stream,
        schema: StructType,
        schedule: Schedule = KEEP_RUNNING,
    ) -> None:
        """Run deduplication with a downstream ``consumer`` that catches up after each batch.

        ``schema`` describes ``records``. The consumer receives each change once, in any order.
        """
        spark = records.sparkSession
        self._claim(spark)
        consumer_schedule = schedule.following(
            lambda catch_up: self.run(records, schedule, catch_up)
        )
        consumer(FileSource(self._changes, schema).stream(spark), consumer_schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._changes).drop("batch_id")

    def _claim(self, spark: SparkSession) -> str:
        checkpoint_path = f"{self.home}/progress"
        claim_outputs(spark, checkpoint_path, [self._changes])
        return checkpoint_path

    @property
    def _changes(self) -> str:
        return f"{self.home}/changes"
