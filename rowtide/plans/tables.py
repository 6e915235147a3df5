"""Jobs that clean the change log and rebuild tables, histories and entities from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.expressions import safe_folder_name
from rowtide.functions.times import day_of, truncate_to_week
from rowtide.operators import changes, entities, erasure, history, snapshots
from rowtide.plans.inputs import DATABASE, TYPED_FEEDS, Inputs, resolve_output_folder
from rowtide.plans.reports import write_report
from rowtide.sinks.typed_tables import build_conversion_report, write_typed_tables
from rowtide.storage import list_names, save, scratch_folder
from rowtide.streaming.replicas import BatchReplica

_LOG_COLUMNS = ("log_offset", "captured_at", "channel", "record_key", "payload")


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return them with their rejection reasons.

    One pass writes both ``status=accepted`` and ``status=quarantined``, partitioned by reason.
    """
    status_expr = "if(reason IS NULL, 'accepted', 'quarantined') AS status"
    validated_df = Inputs(spark, data_dir).checked_log()
    classified_df = validated_df.selectExpr(
        *_LOG_COLUMNS, status_expr, "coalesce(reason, 'none') AS reason"
    )
    saved_df = save(
        classified_df,
        f"{resolve_output_folder(spark, out)}/records",
        "status",
        "reason",
    )
    return saved_df.filter("status = 'quarantined'").select(
        "log_offset", "reason", "payload"
    )


def drop_replays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the deduplicated log, counting how often restarts replayed each change."""
    columns = ("table_name", "row_id", "op", "replays", "last_offset")
    deduplicated_df = changes.deduplicate_changes(
        changes.change_records(Inputs(spark, data_dir).checked_log())
    )
    saved_df = save(
        deduplicated_df.select(*_LOG_COLUMNS, *columns),
        f"{resolve_output_folder(spark, out)}/log",
    )
    return saved_df.select("log_offset", *columns)


def compact_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest record for each primary key, dropping keys deleted by a tombstone."""
    compacted_df = history.compact_log(Inputs(spark, data_dir).table("change_log"))
    return save(compacted_df, f"{resolve_output_folder(spark, out)}/log").drop(
        "captured_at"
    )


def split_into_typed_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one typed change table per source table and return a type conversion report."""
    inputs = Inputs(spark, data_dir)
    tables = write_typed_tables(
        inputs.checked_log(), inputs.catalog, resolve_output_folder(spark, out)
    )
    return build_conversion_report(tables, inputs.table("column_catalog"))


def latest_row_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the current rows of all tables, partitioned by table. No table schemas are needed."""
    inputs = Inputs(spark, data_dir)
    columns = (
        "table_name",
        "row_id",
        "entity_key",
        "log_offset",
        "op",
        "changes",
        "image",
    )
    latest_df = entities.get_latest_rows(inputs.checked_log(), inputs.key_rules).select(
        *columns, safe_folder_name(F.col("table_name")).alias("table")
    )
    return save(latest_df, f"{resolve_output_folder(spark, out)}/rows", "table").select(
        *columns
    )


def entity_documents(
    spark: SparkSession, data_dir: str, rows_per_table: int = 20
) -> DataFrame:
    """Denormalize each entity's current rows across all of its tables into one document."""
    inputs = Inputs(spark, data_dir)
    latest_df = entities.get_latest_rows(inputs.checked_log(), inputs.key_rules)
    return entities.build_entity_documents(latest_df, rows_per_table)


def root_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root entity of each live row by following its parent references."""
    inputs = Inputs(spark, data_dir)
    return entities.root_entities(inputs.checked_log(), inputs.catalog)


def daily_net_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each row's daily changes as one net insert, update or delete, partitioned by day."""
    net_changes_df = history.compute_daily_net_changes(
        Inputs(spark, data_dir).checked_log()
    )
    saved_df = save(
        net_changes_df.hint("rebalance", "day"),
        f"{resolve_output_folder(spark, out)}/changes",
        "day",
    )
    return saved_df.select(*net_changes_df.columns).drop("image")


def undo_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Compute the changes that roll all tables back to ``since``, e.g. after a bad bulk update."""
    return history.build_undo_changes(Inputs(spark, data_dir).checked_log(), since)


def column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with their old and new values."""
    return history.compute_column_diffs(Inputs(spark, data_dir).checked_log()).select(
        "log_offset", "column_name", "table_name", "row_id", "old_value", "new_value"
    )


def row_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every version of each order with its validity interval (SCD Type 2)."""
    orders_df = Inputs(spark, data_dir).checked("order_changes", "status", "amount")
    versions_df = history.build_row_versions(
        changes.get_row_changes(orders_df)
    ).selectExpr(
        "row_id AS order_id",
        "version",
        "log_offset",
        "image.status",
        "image.amount",
        "valid_from_ms",
        "valid_to_ms",
        "ended_by",
        "is_current",
    )
    return save(versions_df, f"{resolve_output_folder(spark, out)}/history")


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the follows table as of a past point in time."""
    fields = ("student_id", "admin_id", "medium", "note")
    follow_changes_df = changes.get_row_changes(
        Inputs(spark, data_dir).checked("follow_changes", *fields)
    )
    return snapshots.get_state_as_of(follow_changes_df, instant).selectExpr(
        "row_id AS id", *(f"image.{name}" for name in fields), "basis", "log_offset"
    )


def merge_into_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a replica of the students table by merging in changes in weekly batches."""
    inputs = Inputs(spark, data_dir)
    replica = BatchReplica(
        resolve_output_folder(spark, out), DATABASE, TYPED_FEEDS["student_changes"]
    )
    replica.start_from(inputs.table("student_snapshot"))
    staging_dir = f"{scratch_folder(spark, 'loads')}/weeks"
    week_start = truncate_to_week(day_of("captured_at"))
    save(
        inputs.table("student_changes").withColumn("week", week_start),
        staging_dir,
        "week",
    )
    for name in list_names(spark, staging_dir):
        if name.startswith("week="):
            replica.merge(spark.read.parquet(f"{staging_dir}/{name}"))
    return replica.read(spark).filter("NOT is_deleted").select("image.*", "last_offset")


def daily_stage_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day student count per stage, with daily inflows and outflows."""
    inputs = Inputs(spark, data_dir)
    return snapshots.compute_daily_balances(
        inputs.table("student_snapshot"),
        changes.get_row_changes(inputs.checked("student_changes", "stage")),
        F.expr("coalesce(image.stage, 'unknown')"),
    ).withColumnRenamed("group", "stage")


def erase_deleted_students(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Write the log without the data of deleted students, or of each ``entity_key`` in ``keys``.

    Alongside ``log``, writes ``hits`` with the record count per erased key, and ``totals.json``,
    which includes the number of unparseable payloads that could not be checked.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    observation = Observation()
    if keys is None:
        students_table = TYPED_FEEDS["student_changes"]
        keys = erasure.find_deleted_entities(
            inputs.checked_log(), students_table, inputs.key_rules
        )
    redacted_df = erasure.erase_entities(
        inputs.opened_log(), keys, inputs.key_rules
    ).observe(
        observation,
        F.expr("count_if(sides != 'none') AS records_hit"),
        F.expr("count_if(payload IS NOT NULL AND NOT is_envelope) AS unreadable"),
    )
    saved_df = save(
        redacted_df.select(*_LOG_COLUMNS, "sides", "removed", "erased_keys"),
        f"{out}/log",
    )
    grouped_by_key = saved_df.selectExpr("explode(erased_keys) AS entity_key").groupBy(
        "entity_key"
    )
    save(grouped_by_key.agg(F.count("*").alias("records")), f"{out}/hits")
    write_report(spark, f"{out}/totals.json", observation.get)
    return saved_df.select("log_offset", "sides", "removed", "payload")


def orders_with_student_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order change with its student's state at that log position (as-of join)."""
    inputs = Inputs(spark, data_dir)
    fields = ["stage", "admin_id"]
    enriched_df = snapshots.with_parent_as_of(
        children=changes.get_row_changes(inputs.checked("order_changes", "student_id")),
        foreign_key="student_id",
        parents=changes.get_row_changes(inputs.checked("student_changes", *fields)),
        parent_snapshot=inputs.table("student_snapshot"),
        parent_fields=fields,
    )
    return enriched_df.withColumnsRenamed(
        {
            "row_id": "order_id",
            "parent_id": "student_id",
            "parent_state": "student_state",
        }
    )


def resolve_merged_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merged duplicate to the surviving student at the end of its merge chain."""
    inputs = Inputs(spark, data_dir)
    snapshot_df = inputs.table("student_snapshot").selectExpr(
        "read_no", "struct(image.id, image.merged_into) AS image"
    )
    changes_df = changes.change_records(
        inputs.checked("student_changes", "merged_into")
    )
    students_df = snapshots.get_current_rows(snapshot_df, changes_df)
    return snapshots.resolve_merges(students_df, "merged_into").withColumnRenamed(
        "row_id", "id"
    )
