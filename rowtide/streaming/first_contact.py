"""Match a parent stream with its child stream, regardless of arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, period_index
from rowtide.operators.changes import DEDUP_KEY_COLUMNS, deduplicate_changes
from rowtide.operators.ordering import min_preceding, with_sliced_windows, sum_preceding
from rowtide.sinks.tables import UpsertTable
from rowtide.storage import cached
from rowtide.streaming.replays import SeenChanges
from rowtide.streaming.runner import KEEP_RUNNING, Schedule, Stream, run_stream
from rowtide.streaming.segments import (
    SegmentedRowStore,
    segment_column,
    shift_segments,
    collect_affected_segments,
)


def as_parents(records: DataFrame) -> DataFrame:
    return _to_join_side(records, "id", is_parent=True)


def as_children(records: DataFrame, foreign_key: str) -> DataFrame:
    return _to_join_side(records, foreign_key, is_parent=False)


def _to_join_side(records: DataFrame, join_key: str, is_parent: bool) -> DataFrame:
    """Project change records to a common schema, with the join key as ``parent_id``."""
    return records.select(
        *DEDUP_KEY_COLUMNS,
        "log_offset",
        "op",
        "commit_ms",
        F.col("image")[join_key].alias("parent_id"),
        F.lit(is_parent).alias("is_parent"),
    )


def count_contacts(inserts_df: DataFrame, within_ms: int) -> DataFrame:
    """For each parent insert, count the matching child inserts in the following ``within_ms``.

    ``inserts_df`` has ``is_parent``, ``log_offset``, ``parent_id`` and ``commit_ms``. A running
    child count is computed per ``parent_id`` in reverse time order and read at both boundaries of
    each window. This avoids a parent-child join, so skewed keys do not cause a row explosion.
    """
    events_df = inserts_df.selectExpr(
        "parent_id",
        "log_offset",
        "commit_ms",
        f"""inline(if(is_parent,
              array(struct(-commit_ms - {within_ms} AS age, 0 AS turn),
                    struct(-commit_ms AS age, 2 AS turn)),
              array(struct(-commit_ms AS age, 1 AS turn))))""",
    )
    running_counts_df = with_sliced_windows(
        events_df,
        ["parent_id"],
        ["age", "turn", "log_offset"],
        children=sum_preceding(F.expr("int(turn = 1)")),
        next_child_ms=min_preceding(F.expr("if(turn = 1, commit_ms, NULL)")),
    )
    return (
        running_counts_df.filter("turn != 1")
        .groupBy("log_offset", "parent_id", F.col("commit_ms").alias("created_ms"))
        .agg(
            F.expr("max(children) - min(children) AS contacts"),
            F.min("next_child_ms").alias("first_ms"),
        )
        .withColumn(
            "first_delay_ms", F.expr("if(contacts > 0, first_ms - created_ms, NULL)")
        )
        .drop("first_ms")
    )


@dataclass(frozen=True)
class FirstContact:
    """Track each new parent's child count within ``within_ms`` and the delay to its first child.

    Insert history is partitioned by commit period. Each batch recomputes only the parents it
    references in the affected periods, so arbitrarily late data is handled without a full scan.
    """

    home: str
    within_ms: int = DAY_MS

    def run(self, records: Stream, schedule: Schedule = KEEP_RUNNING) -> None:
        """Process a stream that combines the outputs of ``as_parents`` and ``as_children``."""
        run_stream(records, self._apply_batch, f"{self.home}/progress", schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._contacts.read(spark)

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_store = SeenChanges(f"{self.home}/seen")
        history = SegmentedRowStore(f"{self.home}/creations")
        period = period_index(F.col("commit_ms"), self.within_ms)
        with cached(dedup_store.unseen(deduplicate_changes(batch_df))) as changes_df:
            inserts_df = changes_df.filter(
                "op = 'c' AND commit_ms IS NOT NULL AND parent_id IS NOT NULL"
            ).select("is_parent", "log_offset", "parent_id", "commit_ms")
            # A child can match parents in its own period or the previous one.
            affected_segments = shift_segments(
                collect_affected_segments(inserts_df, period), -1, 0
            )
            history_df = history.read(
                batch_df.sparkSession,
                shift_segments(affected_segments, 0, 1),
                inserts_df.schema,
            )
            candidates_df = inserts_df
            if history_df is not None:
                batch_keys_df = inserts_df.select("parent_id", "is_parent").distinct()
                candidates_df = inserts_df.unionByName(
                    history_df.join(batch_keys_df, "parent_id", "left_semi")
                ).distinct()
            relevant_df = candidates_df.filter(
                ~F.col("is_parent") | segment_column(period).isin(*affected_segments)
            )
            with cached(relevant_df):
                self._contacts.commit(
                    count_contacts(relevant_df, self.within_ms), batch_id
                )
            history.append(inserts_df, period)
            dedup_store.add(changes_df)

    @property
    def _contacts(self) -> UpsertTable:
        return UpsertTable(f"{self.home}/contacts", ("log_offset",))
