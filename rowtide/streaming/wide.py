"""A denormalized child-parent table, maintained incrementally from both tables' change streams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.snapshots import (
    changes_to_states,
    get_latest_states,
    snapshot_to_states,
)
from rowtide.sinks.tables import UpsertTable
from rowtide.storage import cached
from rowtide.streaming.runner import KEEP_RUNNING, Schedule, run_stream


@dataclass(frozen=True)
class WideTable:
    """An incremental left join of live child rows to their current parents on ``foreign_key``.

    Each batch recomputes the children that changed and those whose parent changed. The latter are
    found through a link table sorted by parent, and all other rows are looked up by id. This avoids
    rescanning earlier batches or collecting a parent's children into one row. States are ordered
    by log position, so replays, late changes and lag between the streams do not affect the result.
    """

    home: str
    foreign_key: str

    def run(
        self,
        children: DataFrame,
        parents: DataFrame,
        parent_snapshot: DataFrame,
        schedule: Schedule = KEEP_RUNNING,
    ) -> None:
        """Consume both change streams, bootstrapping the parent table from a snapshot."""
        child_stream, parent_stream = (
            changes_to_states(records).select(F.struct("*").alias(side))
            for side, records in (("child", children), ("parent", parents))
        )

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                child_states, parent_states = (
                    batch.filter(f"{side} IS NOT NULL").select(f"{side}.*")
                    for side in batch.columns
                )
                if batch_id == 0:
                    parent_states = parent_states.unionByName(
                        snapshot_to_states(parent_snapshot)
                    )
                self._apply(child_states, parent_states, batch_id)

        combined_stream = child_stream.unionByName(
            parent_stream, allowMissingColumns=True
        )
        run_stream(combined_stream, apply_batch, f"{self.home}/progress", schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``row_id``, the ``child`` image and the ``parent`` image (null if unmatched)."""
        return self._table("wide").read(spark).filter("child IS NOT NULL")

    def _apply(
        self, child_states: DataFrame, parent_states: DataFrame, batch_id: int
    ) -> None:
        spark = child_states.sparkSession
        parent_id = F.col("image")[self.foreign_key]
        children, parents = (
            self._table(name, "precedence") for name in ("children", "parents")
        )
        # Reparenting a child leaves a stale link, which only costs an occasional redundant upsert.
        links = self._table("links", keys=("parent_id", "row_id"))
        children.commit(get_latest_states(child_states), batch_id)
        parents.commit(get_latest_states(parent_states), batch_id)
        new_links = child_states.select(parent_id.alias("parent_id"), "row_id")
        links.commit(new_links.dropna().distinct(), batch_id)

        affected = child_states.select("row_id")
        if batch_id > 0:
            changed = parent_states.selectExpr("row_id AS parent_id").distinct()
            affected = affected.union(
                links.read(spark, batch_id - 1, changed).select("row_id")
            )
        with cached(affected.distinct()) as ids, cached(
            children.read(spark, batch_id, ids)
        ) as states:
            child_rows = states.select(
                "row_id",
                parent_id.alias("parent_id"),
                F.expr("if(is_deleted, NULL, image) child"),
            )
            parent_keys = child_rows.selectExpr("parent_id AS row_id").distinct()
            live_parents = parents.read(spark, batch_id, parent_keys).filter(
                "NOT is_deleted"
            )
            parent_rows = live_parents.selectExpr(
                "row_id AS parent_id", "image AS parent"
            )
            wide_rows = child_rows.join(parent_rows, "parent_id", "left").drop(
                "parent_id"
            )
            self._table("wide").commit(wide_rows, batch_id)

    def _table(
        self, name: str, *precedence: str, keys: Sequence[str] = ("row_id",)
    ) -> UpsertTable:
        return UpsertTable(f"{self.home}/{name}", keys, *precedence)
