"""Streaming consumers that run until caught up and resume when rerun with the same ``out``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import (
    DEDUP_KEY_COLUMNS,
    change_records,
    validate_log,
    check_typed,
    prune_image_fields,
)
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.keys import entity_key
from rowtide.plans.inputs import DATABASE, TYPED_FEEDS, Inputs, resolve_output_folder
from rowtide.rules import KeyRules
from rowtide.sources.files import DEFAULT_BATCH_BYTES
from rowtide.streaming.entities import EntitySessions, EntityState
from rowtide.streaming.first_contact import FirstContact, as_children, as_parents
from rowtide.streaming.health import ErrorAlerts, SilentChannels, TableThroughput
from rowtide.streaming.replays import DeduplicatedLog
from rowtide.streaming.replicas import StreamingReplica
from rowtide.streaming.runner import CATCH_UP, Schedule
from rowtide.streaming.totals import StreamingTotals
from rowtide.streaming.wide import WideTable


def _build_keyed_records(log: DataFrame, rules: KeyRules, *columns: str) -> DataFrame:
    records = change_records(validate_log(parse_envelopes(log), DATABASE))
    key = entity_key(rules).alias("entity_key")
    return records.select("log_offset", *DEDUP_KEY_COLUMNS, "op", key, *columns)


def _build_typed_records(records: DataFrame, feed: str, *fields: str) -> DataFrame:
    return change_records(
        check_typed(prune_image_fields(records, *fields), DATABASE, TYPED_FEEDS[feed])
    )


def _run_row_change_consumer(
    consumer: Callable[[DataFrame, Schedule], None],
    inputs: Inputs,
    out: str,
    batch_bytes: int,
) -> None:
    """Run a consumer of keyed row changes in sync with the job that deduplicates the log."""
    transform_args = _build_keyed_records, inputs.key_rules, "commit_ms"
    records = inputs.in_order("change_log", batch_bytes=batch_bytes).transform(
        *transform_args
    )
    schema = inputs.table("change_log").transform(*transform_args).schema
    DeduplicatedLog(f"{out}/clean_log").run_with(consumer, records, schema, CATCH_UP)


def stream_drop_replays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the stream of source changes, regardless of how late duplicates arrive."""
    inputs = Inputs(spark, data_dir)
    deduplicated_log = DeduplicatedLog(f"{resolve_output_folder(spark, out)}/clean_log")
    log = inputs.in_order("change_log")
    deduplicated_log.run(
        log.transform(_build_keyed_records, inputs.key_rules, "payload"), CATCH_UP
    )
    return deduplicated_log.read(spark).select(
        "log_offset", "table_name", "row_id", "op", "entity_key"
    )


def stream_entity_state(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain a running summary per business key across all of its tables."""
    state = EntityState(resolve_output_folder(spark, out))
    _run_row_change_consumer(
        state.run, Inputs(spark, data_dir), state.home, batch_bytes
    )
    return state.read(spark)


def stream_entity_sessions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Sessionize each entity's changes so that consumers can refresh it once per session."""
    sessions = EntitySessions(resolve_output_folder(spark, out))
    _run_row_change_consumer(
        sessions.run, Inputs(spark, data_dir), sessions.home, batch_bytes
    )
    return sessions.read(spark)


def stream_upsert_replica(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert follow-ups into a replica with soft deletes, and quarantine invalid records."""
    replica = StreamingReplica(
        resolve_output_folder(spark, out), DATABASE, TYPED_FEEDS["follow_changes"]
    )
    replica.run(Inputs(spark, data_dir).stream("follow_changes"), CATCH_UP)
    fields = ("student_id", "admin_id", "medium", "duration_s", "note")
    return replica.read(spark).selectExpr(
        "row_id AS id",
        *(f"image.{name}" for name in fields),
        "is_deleted",
        "last_offset",
    )


def stream_order_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the count and amount of live orders per status, retracting superseded values."""
    totals = StreamingTotals(
        resolve_output_folder(spark, out), DATABASE, TYPED_FEEDS["order_changes"]
    )
    totals.run(
        prune_image_fields(
            Inputs(spark, data_dir).stream("order_changes"), "status", "amount"
        ),
        group=F.expr("coalesce(image.status, 'unknown')"),
        amount=F.col("image.amount"),
        schedule=CATCH_UP,
    )
    return totals.read_totals(spark).selectExpr(
        "`group` AS status",
        "live_rows AS live_orders",
        "CAST(total AS DECIMAL(28, 2)) AS total_amount",
    )


def stream_wide_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a denormalized table of orders and their students as both tables change."""
    inputs = Inputs(spark, data_dir)
    wide_table = WideTable(resolve_output_folder(spark, out), "student_id")
    order_fields = ("student_id", "status", "amount")
    student_fields = ("name", "stage", "admin_id")
    snapshot_image = F.struct(
        "image.id", *(f"image.{name}" for name in student_fields)
    ).alias("image")
    wide_table.run(
        _build_typed_records(
            inputs.stream("order_changes"), "order_changes", *order_fields
        ),
        _build_typed_records(
            inputs.stream("student_changes"), "student_changes", *student_fields
        ),
        inputs.table("student_snapshot").select("read_no", snapshot_image),
        CATCH_UP,
    )
    return wide_table.read(spark).selectExpr(
        "row_id AS order_id",
        *(f"child.{name}" for name in order_fields),
        "parent IS NOT NULL AS student_found",
        "parent.name AS student_name",
        "parent.stage",
        "parent.admin_id",
    )


def stream_first_contact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report which new students had a follow-up within a day, regardless of arrival order."""

    def to_join_side(records: DataFrame, feed: str) -> DataFrame:
        if feed == "student_changes":
            return as_parents(_build_typed_records(records, feed))
        return as_children(
            _build_typed_records(records, feed, "student_id"), "student_id"
        )

    inputs = Inputs(spark, data_dir)
    job = FirstContact(resolve_output_folder(spark, out))
    job.run(
        inputs.in_order("student_changes", "follow_changes", unify=to_join_side),
        CATCH_UP,
    )
    return job.read(spark).withColumnsRenamed(
        {"parent_id": "student_id", "contacts": "follows"}
    )


def stream_table_throughput(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain hourly volume per table and operation, counting late records in their own hour."""
    throughput = TableThroughput(resolve_output_folder(spark, out))
    throughput.run(Inputs(spark, data_dir).log_stream(), CATCH_UP)
    return throughput.read(spark)


def stream_error_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a table of the hours in which the rate of error keys was too high."""
    alerts = ErrorAlerts(resolve_output_folder(spark, out))
    alerts.run(Inputs(spark, data_dir).log_stream(), CATCH_UP)
    return alerts.read(spark)


def stream_silent_channels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect when a channel's changes stop arriving and when they resume."""
    monitor = SilentChannels(resolve_output_folder(spark, out))
    monitor.run(Inputs(spark, data_dir).stream("change_log"), CATCH_UP)
    return monitor.read(spark)
