"""Current and point-in-time state of a typed table, built from a snapshot and its changes.

These functions operate on *row states*: ``row_id``, ``image``, ``is_deleted``, ``last_offset``
(the offset of the change that produced the state, null for a snapshot row) and ``precedence``.
The state with the highest precedence wins for each row, so merging states is order-independent
and idempotent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.expressions import to_sorted_csv
from rowtide.functions.times import millis_to_date, epoch_ms
from rowtide.operators.changes import POSITION_COLUMNS, source_order
from rowtide.operators.graphs import follow_pointers
from rowtide.operators.ordering import last_non_null_preceding, with_sliced_windows
from rowtide.storage import materialize


def _state_columns(is_deleted: str) -> list[str]:
    # Invert the offset so that the original record outranks its replays at the same position.
    return [
        "row_id",
        "image",
        f"{is_deleted} AS is_deleted",
        "log_offset AS last_offset",
        "struct(file_no, pos, row_no, ~log_offset AS earliness) AS precedence",
    ]


def get_latest_images(snapshot: DataFrame, sequence_column: str) -> DataFrame:
    """Return the latest ``image`` per id by ``sequence_column``, with a row count in ``copies``."""
    return (
        snapshot.filter("image.id IS NOT NULL")
        .groupBy(F.col("image.id").alias("row_id"))
        .agg(
            F.max_by("image", sequence_column).alias("image"),
            F.count("*").alias("copies"),
        )
    )


def snapshot_to_states(snapshot: DataFrame) -> DataFrame:
    """Convert an initial snapshot to row states, whose null positions sort before every change."""
    null_positions = dict.fromkeys(
        (*POSITION_COLUMNS, "log_offset"), F.lit(None).cast("bigint")
    )
    return (
        get_latest_images(snapshot, "read_no")
        .withColumns(null_positions)
        .selectExpr(*_state_columns("false"))
    )


def changes_to_states(records: DataFrame) -> DataFrame:
    """Convert each change record to its resulting row state. The input may contain replays."""
    return records.selectExpr(*_state_columns("op = 'd'"))


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per row, keeping deletes so late changes cannot restore the row."""
    fields = [name for name in states.columns if name != "row_id"]
    return states.groupBy("row_id").agg(
        *(F.max_by(name, "precedence").alias(name) for name in fields)
    )


def get_current_rows(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Apply change records to a snapshot and return the ``row_id`` and ``image`` of live rows."""
    states = snapshot_to_states(snapshot).unionByName(changes_to_states(records))
    return get_latest_states(states).filter("NOT is_deleted").select("row_id", "image")


def get_state_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the rows that existed at ``as_of``, using only row changes.

    ``basis`` is ``applied`` if the image comes from an earlier change. A row that predates the log
    may have none, so the before image of its first later change is used, with basis ``undone``.
    """
    is_earlier = F.col("commit_ms") < epoch_ms(as_of)
    applied = F.expr(
        "struct(if(op != 'd', image, NULL) AS image, 'applied' AS basis, log_offset)"
    )
    undone = F.expr(
        "struct(if(op IN ('u', 'd'), before, NULL) AS image, 'undone' AS basis, log_offset)"
    )
    effective_state = F.coalesce(
        F.max_by(applied, F.when(is_earlier, source_order())),
        F.min_by(undone, source_order()),
    )
    return (
        changes.filter("commit_ms IS NOT NULL")
        .groupBy("row_id")
        .agg(effective_state.alias("deciding"))
        .select("row_id", "deciding.*")
        .filter("image IS NOT NULL")
    )


def compute_daily_balances(
    snapshot: DataFrame, changes: DataFrame, group: Column
) -> DataFrame:
    """Count the rows in each ``group`` at the start and end of each commit day.

    ``group`` is computed from ``image`` and must not be null. Returns ``day``, ``group``,
    ``opening``, ``entered``, ``exited`` and ``closing`` where either balance is above 0. Changes
    without a commit time are ignored, and intermediate transitions within a day are not counted.

    Changes are first reduced to one per row and day, so the number of days bounds every window.
    """
    state = F.struct(source_order(), F.when(F.col("op") != "d", group).alias("group"))
    daily_states = materialize(
        changes.filter("commit_ms IS NOT NULL")
        .groupBy("row_id", millis_to_date(F.col("commit_ms")).alias("day"))
        .agg(F.max(state).alias("state"))
    )
    # Snapshot rows enter their group on a null day, which sorts before all other days.
    initial_groups = get_latest_images(snapshot, "read_no").select(
        "row_id", group.alias("exported")
    )
    row_window = Window.partitionBy("row_id").orderBy("day")
    transitions = (
        daily_states.unionByName(initial_groups, allowMissingColumns=True)
        .withColumn("newest", F.max("state").over(row_window))
        .withColumn("now", F.expr("nvl2(newest, newest.group, exported)"))
        .withColumn("was", F.lag("now").over(row_window))
        .filter("now IS DISTINCT FROM was")
        .selectExpr(
            "day", "stack(2, now, 1, 0, was, 0, 1) AS (`group`, entered, exited)"
        )
        .filter("`group` IS NOT NULL")
    )
    sums = [F.sum(name).alias(name) for name in ("entered", "exited")]
    daily_flows = materialize(transitions.groupBy("group", "day").agg(*sums))
    date_spine = (
        daily_flows.select("group")
        .distinct()
        .withColumn("days", daily_states.agg(F.collect_set("day")).scalar())
        .selectExpr(
            "`group`", "explode_outer(days) AS day", "0L AS entered", "0L AS exited"
        )
    )
    net_change = F.col("entered") - F.col("exited")
    return (
        daily_flows.unionByName(date_spine)
        .groupBy("group", "day")
        .agg(*sums)
        .withColumn(
            "closing",
            F.sum(net_change).over(Window.partitionBy("group").orderBy("day")),
        )
        .withColumn("opening", F.col("closing") - net_change)
        .filter("day IS NOT NULL AND (opening > 0 OR closing > 0)")
        .select("day", "group", "opening", "entered", "exited", "closing")
    )


def with_parent_as_of(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    parent_snapshot: DataFrame,
    parent_fields: list[str],
) -> DataFrame:
    """Join each child row change to its parent's state as of that position in their shared log.

    Returns the child's ``log_offset`` and ``row_id``, the ``parent_id``, the ``parent_fields`` and
    ``parent_state``: ``opening``, ``changed``, ``deleted`` or ``unknown``.

    The as-of join unions both sides into one timeline per parent, so its cost scales with the sum
    of the parent and child changes rather than their product.
    """
    fields = F.struct(*(F.col("image")[name].alias(name) for name in parent_fields))
    is_live = F.col("op") != "d"
    # At equal positions a child sorts first, so it sees only strictly earlier parent changes.
    child_events = children.select(
        F.col("image")[foreign_key].alias("parent_id"),
        *POSITION_COLUMNS,
        F.lit(0).alias("turn"),
        "log_offset",
        "row_id",
    )
    parent_versions = parents.select(
        F.col("row_id").alias("parent_id"),
        *POSITION_COLUMNS,
        F.lit(1).alias("turn"),
        F.struct(
            F.when(is_live, "changed").otherwise("deleted").alias("state"),
            F.when(is_live, fields).alias("fields"),
        ).alias("version"),
    )
    initial_versions = get_latest_images(parent_snapshot, "read_no").select(
        F.col("row_id").alias("parent_id"),
        F.struct(F.lit("opening").alias("state"), fields.alias("fields")).alias(
            "version"
        ),
    )
    timeline = child_events.unionByName(
        parent_versions, allowMissingColumns=True
    ).unionByName(initial_versions, allowMissingColumns=True)
    matched = with_sliced_windows(
        materialize(timeline),
        ["parent_id"],
        [*POSITION_COLUMNS, "turn", "log_offset"],
        parent=last_non_null_preceding(F.col("version")),
    )
    return matched.filter("turn = 0").selectExpr(
        "log_offset",
        "row_id",
        "parent_id",
        "coalesce(parent.state, 'unknown') AS parent_state",
        "parent.fields.*",
    )


def compare_replica(expected: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the discrepancies between a downstream replica and the ``expected`` rows.

    ``finding`` is ``missing``, ``extra``, ``different`` (in the ``differing`` fields) or
    ``doubled``. If a row has multiple ``copies``, the most recently loaded one is compared.
    """
    expected_image = F.col("wanted")
    actual_image = F.col("image")
    differing_fields = F.array(
        *(
            F.when(~expected_image[name].eqNullSafe(actual_image[name]), name)
            for name in expected.schema["image"].dataType.names
        )
    )
    joined = (
        expected.withColumnRenamed("image", "wanted")
        .join(get_latest_images(replica, "load_no"), "row_id", "full")
        .withColumn("differing", to_sorted_csv(differing_fields))
    )
    finding = F.expr(
        """CASE WHEN image IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'extra'
                WHEN differing != '' THEN 'different' WHEN copies > 1 THEN 'doubled' END"""
    )
    return (
        joined.withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "row_id",
            "finding",
            "if(finding = 'different', differing, NULL) AS differing",
            "coalesce(copies, 0) AS copies",
        )
    )


def resolve_merges(rows: DataFrame, merged_into_field: str) -> DataFrame:
    """Resolve each merged duplicate to the surviving row at the end of its merge chain.

    ``outcome`` is ``resolved``, ``dangling`` if the chain leads to no current row, or ``loop``.
    """
    pointers = rows.select(
        F.col("row_id").alias("node"), F.col("image")[merged_into_field].alias("target")
    )
    return (
        follow_pointers(pointers)
        .filter("hops IS DISTINCT FROM 0")
        .selectExpr(
            "node AS row_id",
            """CASE WHEN end_is_node THEN 'resolved' WHEN NOT end_is_node THEN 'dangling'
                    ELSE 'loop' END AS outcome""",
            "end AS final_id",
            "int(hops) AS hops",
        )
    )
