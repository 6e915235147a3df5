"""Jobs that audit change capture, delivery and downstream replicas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_ms
from rowtide.operators import (
    damage,
    deliveries,
    entities,
    integrity,
    load,
    schemas,
    snapshots,
)
from rowtide.operators.capture import filter_captured
from rowtide.operators.changes import change_records, get_row_changes
from rowtide.plans.inputs import DATABASE, LEGACY_PROFILE, Inputs, resolve_output_folder
from rowtide.storage import save


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost or corrupt changes by comparing each before image to the row's previous state."""
    return integrity.find_image_chain_breaks(
        get_row_changes(Inputs(spark, data_dir).checked_log())
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order changes and flag those that would corrupt a naive consumer's state."""
    return integrity.find_late_arrivals(
        get_row_changes(Inputs(spark, data_dir).checked_log())
    )


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connector restarts from runs of replayed records and report how far each rewound."""
    return integrity.find_replay_runs(
        change_records(Inputs(spark, data_dir).checked_log())
    )


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of transaction numbers missing from the log."""
    return integrity.find_transaction_gaps(Inputs(spark, data_dir).sources_of_log())


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changes by source transaction and flag transactions that span multiple message keys."""
    inputs = Inputs(spark, data_dir)
    return integrity.summarize_transactions(inputs.checked_log(), inputs.key_rules)


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live rows whose parent is deleted or was never seen."""
    inputs = Inputs(spark, data_dir)
    return entities.find_orphaned_rows(inputs.checked_log(), inputs.catalog)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns and JSON types seen in the log with the declared schemas."""
    inputs = Inputs(spark, data_dir)
    return schemas.detect_schema_drift(
        inputs.checked_log(), inputs.table("column_catalog")
    )


def reconcile_replica(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Compare the downstream student replica with its expected state at ``as_of``."""
    inputs = Inputs(spark, data_dir)
    prior_changes = get_row_changes(inputs.checked("student_changes")).filter(
        F.col("commit_ms") < epoch_ms(as_of)
    )
    expected = snapshots.get_current_rows(
        inputs.table("student_snapshot"), prior_changes
    )
    findings = snapshots.compare_replica(expected, inputs.table("student_replica"))
    return findings.withColumnRenamed("row_id", "id")


def reconcile_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find lost, duplicate or unexpected deliveries in the best-effort feed; prepare a resend."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    discrepancies = deliveries.reconcile_deliveries(
        inputs.sources_of_log(),
        inputs.table("delivery_receipts"),
        inputs.profile(LEGACY_PROFILE),
    )
    findings = save(discrepancies, f"{out}/findings")
    records_to_resend = deliveries.get_records_to_resend(
        inputs.table("change_log"), findings
    )
    records_to_resend.write.parquet(f"{out}/resend")
    return findings


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-minute size and age of the backlog awaiting broker acknowledgement."""
    inputs = Inputs(spark, data_dir)
    sent = filter_captured(inputs.sources_of_log(), inputs.profile(LEGACY_PROFILE))
    return deliveries.compute_delivery_backlog(sent, inputs.table("delivery_receipts"))


def delivery_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check from the receipts that each key was delivered in order and to a single partition."""
    inputs = Inputs(spark, data_dir)
    return deliveries.find_order_violations(
        inputs.keyed_log(), inputs.table("delivery_receipts")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of commit-to-capture lag per table and day."""
    return load.compute_lag_quantiles(
        Inputs(spark, data_dir).sources_of_log(), DATABASE
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, tolerance: float = 5.0
) -> DataFrame:
    """Flag hours in which a channel's record volume was unusually high or low."""
    return load.detect_volume_anomalies(
        Inputs(spark, data_dir).table("change_log"), tolerance
    )


def group_unreadable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable payloads by type of corruption, with an example of each."""
    return damage.summarize_corrupt_payloads(Inputs(spark, data_dir).opened_log())
