"""Jobs that train models on log data before a cutoff and evaluate them on data after it."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import WEEK_MS, epoch_ms
from rowtide.models import leads, table_names, volume
from rowtide.operators.changes import SOURCE_ORDER_COLUMNS, get_row_changes
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.keys import has_rule
from rowtide.operators.load import count_records_by_hour
from rowtide.plans.inputs import Inputs, resolve_output_folder
from rowtide.plans.reports import write_report
from rowtide.storage import materialize, save


def forecast_volume(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = datetime(2025, 3, 24, tzinfo=UTC),
    training_hours: int = 3 * volume.HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast each channel's hourly volume for the week starting at the cutoff."""
    out = resolve_output_folder(spark, out)
    counts = materialize(
        count_records_by_hour(Inputs(spark, data_dir).table("change_log"))
    )
    forecast = save(volume.forecast_volume(counts, cutoff), f"{out}/forecast")
    errors = volume.compute_forecast_errors(forecast, counts, cutoff, training_hours)
    write_report(spark, f"{out}/quality.json", errors.first().asDict())
    return forecast


def recover_missing_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Predict missing table names, using labelled records from the cutoff onward as a test set."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    train_test_split = F.when(F.col("captured_at") < cutoff, "train").otherwise("test")
    role = F.when(table_names.is_table_name_missing(), "repair").when(
        has_rule(inputs.key_rules), train_test_split
    )
    records = materialize(
        table_names.with_field_names(inputs.opened_log()).select(
            "log_offset",
            role.alias("role"),
            F.col("source.table").alias("table_name"),
            "members",
        )
    )
    model = table_names.train_table_model(records.filter("role = 'train'"))
    if model is not None:
        model.save(f"{out}/model")
    predictions = table_names.predict_tables(
        model, records.filter("role IN ('test', 'repair')")
    )
    test_metrics = table_names.compute_accuracy(predictions.filter("role = 'test'"))
    write_report(spark, f"{out}/quality.json", test_metrics.first().asDict())
    return predictions.select("log_offset", "role", "predicted_table", "confidence")


def repair_missing_keys(
    spark: SparkSession,
    data_dir: str,
    saved_model: str | None = None,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Repair the keys of records with no table name, using a saved or newly trained model.

    A new model is trained on every named table, including those without a key rule.
    """
    inputs = Inputs(spark, data_dir)
    parsed_log = inputs.opened_log()
    rules = inputs.key_rules
    if saved_model:
        model = PipelineModel.load(saved_model)
        return table_names.repair_keys(model, parsed_log, rules, min_confidence)
    # Materialize the training examples and the few payloads to repair in one pass over the log.
    records = materialize(
        table_names.with_field_names(parsed_log).select(
            "log_offset",
            "members",
            F.when(~table_names.is_table_name_missing(), F.col("source.table")).alias(
                "table_name"
            ),
            F.when(table_names.is_table_name_missing(), F.col("payload")).alias(
                "payload"
            ),
        )
    )
    model = table_names.train_table_model(records.filter("table_name IS NOT NULL"))
    records_to_repair = parse_envelopes(records.filter("payload IS NOT NULL"))
    return table_names.repair_keys(model, records_to_repair, rules, min_confidence)


def score_new_leads(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Score students created at or after the cutoff by probability of enrolling within a week."""
    out = resolve_output_folder(spark, out)
    students = get_row_changes(Inputs(spark, data_dir).checked("student_changes"))
    changes = materialize(
        students.select("row_id", *SOURCE_ORDER_COLUMNS, "op", "commit_ms", "image")
    )
    model = leads.train_lead_model(changes, cutoff, f"{out}/model")
    ms_since_cutoff = F.col("created_ms") - epoch_ms(cutoff)
    scored = leads.score_leads(
        model, materialize(leads.find_leads(changes).filter(ms_since_cutoff >= 0))
    )
    roc_auc = leads.compute_roc_auc(scored.filter(ms_since_cutoff < WEEK_MS), changes)
    write_report(spark, f"{out}/quality.json", {"area_under_roc": roc_auc})
    return scored.select("student_id", "created_ms", "score")
