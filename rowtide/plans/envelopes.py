"""Jobs that parse, filter, render and assign keys to individual records."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import capture, envelopes, monitors, render, rewrite
from rowtide.plans.inputs import (
    MAIN_PROFILE,
    ORDER_DECIMALS,
    TYPED_FEEDS,
    Inputs,
    resolve_output_folder,
)
from rowtide.plans.reports import write_report
from rowtide.sinks import kafka
from rowtide.storage import save
from rowtide.streaming.feeds import unfiltered_messages

_NORMALIZED_ORDER_FIELDS = (
    "amount",
    "voucher",
    "is_gift",
    "due_date",
    "created_at",
    "paid_at",
    "payer",
    "instalments",
    "courses",
    "discounts",
)


def change_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the typed feeds into one change log of connector JSON that any log job can read."""
    inputs = Inputs(spark, data_dir)
    log = render.to_change_log(map(inputs.spread_table, TYPED_FEEDS))
    return save(log, f"{resolve_output_folder(spark, out)}/change_log.parquet")


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the operation, table, position and row id of each log record into columns."""
    return envelopes.flatten_envelopes(Inputs(spark, data_dir).opened_log())


def capture_filter(
    spark: SparkSession, data_dir: str, profile: str = MAIN_PROFILE
) -> DataFrame:
    """Filter the log to a profile's tables, keeping malformed records with no table name."""
    inputs = Inputs(spark, data_dir)
    return capture.filter_captured(
        inputs.sources_of_log(), inputs.profile(profile)
    ).selectExpr(
        "log_offset", "source.db AS db_name", "source.table AS table_name", "payload"
    )


def business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log record the business key shared by an entity and its child rows."""
    keyed = Inputs(spark, data_dir).keyed_log()
    return keyed.select("log_offset", "msg_key", "key_kind", "payload")


def rewrite_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log's connector JSON into business envelopes with decoded decimals."""
    inputs = Inputs(spark, data_dir)
    return rewrite.rewrite_envelopes(inputs.opened_log(), inputs.catalog).selectExpr(
        "log_offset", "op", "source.table AS table_name", "decoded", "value"
    )


def decode_log_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every declared decimal in the log as plain text, or null if it cannot be decoded."""
    inputs = Inputs(spark, data_dir)
    return rewrite.list_decimals(inputs.opened_log(), inputs.catalog)


def business_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render typed order records as JSON that consumers can use directly."""
    orders = Inputs(spark, data_dir).spread_table("order_changes")
    return render.with_business_envelope(orders, ORDER_DECIMALS).select(
        "log_offset", "value"
    )


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render typed order records in the connector's standard JSON format."""
    orders = Inputs(spark, data_dir).spread_table("order_changes")
    return render.with_raw_envelope(orders).select("log_offset", "value")


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively convert decimal, binary and temporal order fields to JSON-safe values."""
    orders = render.select_images(Inputs(spark, data_dir).table("order_changes"))
    fields = (f"image.{name}" for name in _NORMALIZED_ORDER_FIELDS)
    return render.normalize_columns(orders.select("log_offset", *fields))


def decode_typed_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order decimals that arrive as numbers, bytes or text into one readable format."""
    orders = Inputs(spark, data_dir).table("order_changes")
    return render.decode_image_decimals(orders, ORDER_DECIMALS).selectExpr(
        "log_offset",
        "amount",
        "fee_rate",
        "credit_bytes AS credit",
        "rebate_text AS rebate",
    )


def topic_records(
    spark: SparkSession, data_dir: str, partitions: int = 12
) -> DataFrame:
    """Convert each log record to a Kafka record, assigning its partition by key."""
    inputs = Inputs(spark, data_dir)
    topic = inputs.profile(MAIN_PROFILE).topic
    messages = unfiltered_messages(inputs.log(), inputs.key_rules, topic)
    return kafka.to_topic_records(messages, partitions)


def debug_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each keyed record as one valid JSON line, even if its payload is malformed."""
    key = F.col("msg_key")
    is_envelope = F.col("is_envelope")
    line = monitors.format_debug_line(key, envelopes.published_payload(), is_envelope)
    keyed = Inputs(spark, data_dir).keyed_log()
    return keyed.select(
        "log_offset", key, is_envelope.alias("nested"), line.alias("line")
    )


def sample_by_key(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Sample a percentage of keys for debugging, keeping all records for each sampled key."""
    sampled = monitors.sample_by_key(Inputs(spark, data_dir).keyed_log(), percent)
    return sampled.select("log_offset", "msg_key", "payload")


def event_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an audit row for every record to ``audit``, and report the run's totals."""
    out = resolve_output_folder(spark, out)
    totals = Observation()
    rows = monitors.build_audit_rows(Inputs(spark, data_dir).keyed_log())
    audit = save(rows.observe(totals, *monitors.audit_metrics()), f"{out}/audit")
    write_report(spark, f"{out}/totals.json", totals.get)
    return audit
