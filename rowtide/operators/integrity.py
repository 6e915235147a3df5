"""CDC integrity checks for missing changes, out-of-order delivery and split transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import to_sorted_csv
from rowtide.operators.changes import (
    DEDUP_KEY_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    get_row_changes,
)
from rowtide.operators.history import changed_fields
from rowtide.operators.keys import entity_key
from rowtide.operators.ordering import (
    max_preceding,
    last_non_null_preceding,
    with_sliced_windows,
    sum_preceding,
)
from rowtide.rules import KeyRules
from rowtide.storage import materialize

_GTID_PATTERN = r"\A[^:]++:[0-9]{1,18}\z"


def find_image_chain_breaks(changes: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row.

    ``kind`` is ``create_on_live``, ``change_after_delete`` or ``before_mismatch``. For a mismatch,
    ``differing`` lists the fields that differ between the before image and the previous image.
    """
    materialized_df = materialize(
        changes.select(*ROW_KEY_COLUMNS, *SOURCE_ORDER_COLUMNS, "op", "before", "image")
    )
    with_previous_df = with_sliced_windows(
        materialized_df,
        ROW_KEY_COLUMNS,
        SOURCE_ORDER_COLUMNS,
        previous=last_non_null_preceding(F.struct("log_offset", "op", "image")),
    )
    mismatched_fields = changed_fields(F.col("previous.image"), F.col("before"))
    kind = F.expr(
        """CASE WHEN op = 'c' AND previous.op != 'd' THEN 'create_on_live'
                WHEN op IN ('u', 'd') AND previous.op = 'd' THEN 'change_after_delete'
                WHEN op IN ('u', 'd') AND size(differing) > 0 THEN 'before_mismatch' END"""
    )
    return (
        with_previous_df.withColumn("differing", mismatched_fields)
        .withColumn("kind", kind)
        .filter("kind IS NOT NULL")
        .select(
            "log_offset",
            *ROW_KEY_COLUMNS,
            F.col("previous.log_offset").alias("previous_offset"),
            "kind",
            F.when(
                F.col("kind") == "before_mismatch", to_sorted_csv(F.col("differing"))
            ).alias("differing"),
        )
    )


def find_late_arrivals(changes: DataFrame) -> DataFrame:
    """Find changes that arrived after a change with a higher log position.

    A late change is ``stale`` if both affect the same row, so applying them in arrival order gives
    the wrong state. ``behind_ms`` is its lag behind the highest commit time seen before it.
    """
    position = F.struct(*POSITION_COLUMNS).alias("position")
    global_key = F.lit(0).alias("whole_log")
    arrivals = materialize(
        changes.select(
            "log_offset", *ROW_KEY_COLUMNS, position, "commit_ms", global_key
        )
    )
    max_position = max_preceding(F.col("position"))
    max_commit_ms = max_preceding(F.col("commit_ms"))
    late_df = with_sliced_windows(
        arrivals,
        ["whole_log"],
        ["log_offset"],
        reached=max_position,
        clock=max_commit_ms,
    ).filter("reached > position")
    stale_df = (
        with_sliced_windows(
            arrivals, ROW_KEY_COLUMNS, ["log_offset"], reached=max_position
        )
        .filter("reached > position")
        .selectExpr("log_offset", "true AS stale")
    )
    return late_df.join(stale_df, "log_offset", "left").selectExpr(
        "log_offset",
        *ROW_KEY_COLUMNS,
        "coalesce(stale, false) AS stale",
        "clock - commit_ms AS behind_ms",
    )


def find_transaction_gaps(parsed_df: DataFrame) -> DataFrame:
    """Find missing GTID ranges between each server's lowest and highest observed transactions."""
    gtids = (
        parsed_df.filter(F.col("source.gtid").rlike(_GTID_PATTERN))
        .selectExpr(
            "substring_index(source.gtid, ':', 1) AS server",
            "bigint(substring_index(source.gtid, ':', -1)) AS number",
        )
        .distinct()
    )
    return (
        with_sliced_windows(
            materialize(gtids),
            ["server"],
            ["number"],
            previous=last_non_null_preceding(F.col("number")),
        )
        .filter("number > previous + 1")
        .selectExpr(
            "server",
            "previous + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous - 1 AS missing",
        )
    )


def summarize_transactions(validated_df: DataFrame, rules: KeyRules) -> DataFrame:
    """Return one summary row per source transaction.

    Consumers may see a partial transaction if it spans multiple ``entity_keys``.
    """
    changes = get_row_changes(
        validated_df.withColumns(
            {"gtid": F.col("source.gtid"), "entity_key": entity_key(rules)}
        )
    )
    return (
        changes.filter("gtid IS NOT NULL")
        .groupBy("gtid")
        .agg(
            F.count("*").alias("changes"),
            F.expr("count_if(op = 'd') AS deletes"),
            to_sorted_csv(F.collect_set("table_name")).alias("table_names"),
            F.count_distinct("entity_key").alias("entity_keys"),
            F.max("commit_ms").alias("commit_ms"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def find_replay_runs(records: DataFrame) -> DataFrame:
    """Find runs of consecutive replayed change records.

    Each run indicates a connector restart. ``rewound_to`` is the lowest original offset replayed,
    which shows how much progress had not been checkpointed.
    """
    arrivals = materialize(
        records.select(*DEDUP_KEY_COLUMNS, "log_offset", "captured_at")
    )
    duplicates = (
        arrivals.groupBy(*DEDUP_KEY_COLUMNS)
        .agg(F.min("log_offset").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    flagged_df = arrivals.join(
        materialize(duplicates), list(DEDUP_KEY_COLUMNS), "left"
    ).selectExpr(
        "0 AS log",
        "log_offset",
        "captured_at",
        "nullif(original, log_offset) AS original",
    )
    run_id = sum_preceding(F.expr("int(original IS NULL)"))
    return (
        with_sliced_windows(
            materialize(flagged_df), ["log"], ["log_offset"], run=run_id
        )
        .filter("original IS NOT NULL")
        .groupBy("run")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.min("captured_at").alias("started_at"),
            F.count("*").alias("replays"),
            F.min("original").alias("rewound_to"),
        )
        .drop("run")
    )
