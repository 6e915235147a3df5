"""Row history: versions, net changes, column-level diffs and log compaction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import millis_to_date, epoch_ms
from rowtide.operators.changes import (
    ROW_KEY_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    get_row_changes,
    source_order,
)
from rowtide.operators.envelopes import extract_image_json
from rowtide.operators.ordering import next_row, with_sliced_windows, sum_preceding
from rowtide.storage import materialize


def build_row_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per non-delete change, with its validity interval.

    Each version is closed by the row's next change in log position order, regardless of
    timestamps. Version numbers do not reset after a delete.
    """
    materialized_df = materialize(
        changes.select(
            *ROW_KEY_COLUMNS, *SOURCE_ORDER_COLUMNS, "op", "commit_ms", "image"
        )
    )
    versioned_df = with_sliced_windows(
        materialized_df,
        ROW_KEY_COLUMNS,
        SOURCE_ORDER_COLUMNS,
        version=sum_preceding(F.expr("int(op != 'd')"), start=1),
        successor=next_row("op", "commit_ms"),
    )
    return versioned_df.filter("op != 'd'").selectExpr(
        *ROW_KEY_COLUMNS,
        "version",
        "log_offset",
        "image",
        "commit_ms AS valid_from_ms",
        "successor.commit_ms AS valid_to_ms",
        "successor.op AS ended_by",
        "successor IS NULL AS is_current",
    )


def compute_daily_net_changes(validated_df: DataFrame) -> DataFrame:
    """Collapse each row's changes per commit date into one insert, update or delete.

    The result carries the latest image. Rows created and then deleted on the same day are omitted.
    """
    image_json_df = validated_df.withColumn(
        "image", extract_image_json(F.col("image_side"))
    )
    change = F.struct("op", "log_offset")
    daily_df = (
        get_row_changes(image_json_df)
        .filter("commit_ms IS NOT NULL")
        .groupBy(
            "row_id", "table_name", millis_to_date(F.col("commit_ms")).alias("day")
        )
        .agg(
            F.min_by(change, source_order()).alias("first"),
            F.max_by(change, source_order()).alias("last"),
            F.max_by("image", source_order()).alias("image"),
            F.count("*").alias("changes"),
        )
    )
    return daily_df.filter("NOT (first.op = 'c' AND last.op = 'd')").selectExpr(
        "day",
        *ROW_KEY_COLUMNS,
        """CASE WHEN last.op = 'd' THEN 'delete' WHEN first.op = 'c' THEN 'insert'
                ELSE 'update' END AS net_op""",
        "changes",
        "first.log_offset AS first_offset",
        "last.log_offset AS last_offset",
        "image",
    )


def build_undo_changes(validated_df: DataFrame, since: datetime) -> DataFrame:
    """Build one compensating change per row to roll it back to its state at ``since``.

    ``undo_op`` is ``d`` if the row did not exist then, ``c`` if it no longer exists, and ``u``
    otherwise; the last two include the ``image`` to restore. Rows with an unchanged image are
    omitted. ``undone`` counts the changes at or after ``since`` or with no commit time.

    The state at ``since`` is resolved as in ``snapshots.get_state_as_of``, and ``basis`` records
    how: ``applied`` from an earlier change, or ``undone`` from the first later one. It is
    ``unrecorded`` when deleting a row that has neither an earlier image nor a create in the log.
    """
    is_before_cutoff = F.col("commit_ms") < epoch_ms(since)
    use_before_image = ~is_before_cutoff & F.expr(
        "op IN ('u', 'd') AND before IS NOT NULL"
    )
    image_json_df = validated_df.withColumns(
        {
            "leaves": F.when(
                F.col("op") != "d", extract_image_json(F.col("image_side"))
            ),
            "finds": F.when(use_before_image, extract_image_json(F.lit("before"))),
        }
    )
    applied_state = F.expr("struct(leaves AS image, 'applied' AS basis)")
    undone_state = F.expr(
        "struct(finds AS image, if(op = 'c' OR finds IS NOT NULL, 'undone', 'unrecorded') AS basis)"
    )
    state_at_cutoff = F.coalesce(
        F.max_by(applied_state, F.when(is_before_cutoff, source_order())),
        F.min_by(undone_state, F.when(~is_before_cutoff, source_order())),
    )
    return (
        get_row_changes(image_json_df)
        .groupBy("row_id", "table_name")
        .agg(
            state_at_cutoff.alias("past"),
            F.max_by("leaves", source_order()).alias("now"),
            F.count_if(~is_before_cutoff.eqNullSafe(True)).alias("undone"),
        )
        .filter("past.image IS DISTINCT FROM now")
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "CASE WHEN past.image IS NULL THEN 'd' WHEN now IS NULL THEN 'c' ELSE 'u' END undo_op",
            "undone",
            "past.image",
            "coalesce(past.basis, 'unrecorded') AS basis",
        )
    )


def changed_fields(old: Column, new: Column) -> Column:
    """Return the names of fields that differ between two images.

    The comparison is null-safe, and missing fields are treated as null.
    """
    field_names = F.array_union(F.map_keys(old), F.map_keys(new))
    return F.filter(field_names, lambda name: ~old[name].eqNullSafe(new[name]))


def compute_column_diffs(validated_df: DataFrame) -> DataFrame:
    """Return one row per column changed by an update, with its old and new values as strings.

    Images are compared before deduplication, so only the diffs are shuffled.
    """
    before, after = F.col("before"), F.col("after")
    diffs = F.transform(
        changed_fields(before, after),
        lambda name: F.struct(
            name.alias("column_name"),
            before[name].alias("old_value"),
            after[name].alias("new_value"),
        ),
    )
    diffs_df = validated_df.withColumn("diffs", F.when(F.col("op") == "u", diffs))
    return get_row_changes(diffs_df).select(
        "log_offset", *ROW_KEY_COLUMNS, F.inline("diffs")
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Keep the latest record per primary key, like a compacted topic, without parsing payloads.

    A tombstone deletes its key. Records without a channel or key cannot be superseded, so they are
    all retained and bypass the shuffle. ``superseded`` counts the records that each one replaces.
    """
    has_key = F.expr("channel IS NOT NULL AND record_key IS NOT NULL")
    value_columns = [
        name for name in log.columns if name not in ("record_key", "channel")
    ]
    latest_df = (
        log.filter(has_key)
        .groupBy("record_key", "channel")
        .agg(
            *(F.max_by(name, "log_offset").alias(name) for name in value_columns),
            F.expr("count(*) - 1 AS superseded"),
        )
    )
    unkeyed_df = log.filter(~has_key).withColumn("superseded", F.lit(0).cast("bigint"))
    return unkeyed_df.unionByName(latest_df.filter("payload IS NOT NULL"))
