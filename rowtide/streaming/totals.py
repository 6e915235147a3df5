"""Streaming totals over a CDC table's live rows, with retractions for updates and deletes."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import change_records, check_typed
from rowtide.operators.snapshots import changes_to_states
from rowtide.sinks.tables import SnapshotTable
from rowtide.streaming.aggregates import run_aggregate
from rowtide.streaming.runner import KEEP_RUNNING, Schedule


@dataclass(frozen=True)
class StreamingTotals:
    """The count and sum of a table's live rows per group, published after each batch.

    Spark's state store holds each row's latest contribution and its log position. A batch only
    accesses state for the rows it contains. Retractions use the stored contribution rather than
    the before image, which can be wrong if a change was lost. Replayed and stale changes have no
    effect.
    """

    home: str
    database: str
    table: str

    def run(
        self,
        records: DataFrame,
        group: Column,
        amount: Column,
        schedule: Schedule = KEEP_RUNNING,
    ) -> None:
        """Aggregate typed records. ``group`` and the decimal ``amount`` derive from ``image``."""
        states = changes_to_states(
            change_records(check_typed(records, self.database, self.table))
        )
        contribution = F.struct(group.alias("group"), amount.alias("amount"))
        contribution_type = states.select(contribution).schema[0].dataType
        total_type = f"DECIMAL(38, {contribution_type['amount'].dataType.scale})"
        contributions = states.select(
            "row_id",
            _encode_sort_key(states.schema["precedence"].dataType.names).alias(
                "precedence"
            ),
            F.when(~F.col("is_deleted"), F.to_json(contribution)).alias("share"),
        )
        signed = "coalesce(if(sign > 0, share.amount, -share.amount), 0)"
        deltas = (
            _compute_deltas(contributions)
            .select(F.from_json("share", contribution_type).alias("share"), "sign")
            .selectExpr(
                "share.group",
                "bigint(sign) AS live_rows",
                f"CAST({signed} AS {total_type}) total",
            )
        )
        run_aggregate(deltas, self._add, f"{self.home}/progress", schedule)

    def read_totals(self, spark: SparkSession) -> DataFrame:
        """Return ``group``, ``live_rows`` and ``total`` for each group that has live rows."""
        return self._totals.read(spark)

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            deltas = deltas.unionByName(
                self._totals.read(deltas.sparkSession, batch_id - 1)
            )
        sums = (F.sum(name).alias(name) for name in ("live_rows", "total"))
        self._totals.commit(
            deltas.groupBy("group").agg(*sums).where("live_rows > 0"), batch_id
        )

    @property
    def _totals(self) -> SnapshotTable:
        return SnapshotTable(f"{self.home}/totals")


def _encode_sort_key(fields: list[str]) -> Column:
    """Encode the integer ``fields`` of ``precedence`` as an order-preserving string."""
    unsigned = (F.col("precedence")[field].bitwiseXOR(-(2**63)) for field in fields)
    return F.concat(*(F.lpad(F.hex(number), 16, "0") for number in unsigned))


def _compute_deltas(contributions: DataFrame) -> DataFrame:
    """For each changed row, emit its old ``share`` with ``sign`` -1 and its new one with +1.

    Uses a stateful pandas function because no built-in aggregate exposes its pre-batch value.
    """

    def update_state(_, pdf_iter, state):
        previous = latest = tuple(state.get) if state.exists else ("", None)
        for pdf in pdf_iter:
            precedences = pdf["precedence"].to_numpy()
            max_index = precedences.argmax()
            if precedences[max_index] > latest[0]:
                latest = precedences[max_index], pdf["share"].iat[max_index]
        if latest != previous:
            state.update(latest)
        if latest[1] != previous[1]:
            yield pd.DataFrame({"share": [previous[1], latest[1]], "sign": [-1, 1]})

    deltas = contributions.groupBy("row_id").applyInPandasWithState(
        update_state,
        "share STRING, sign INT",
        "precedence STRING, share STRING",
        "update",
        "NoTimeout",
    )
    return deltas.where("share IS NOT NULL")
