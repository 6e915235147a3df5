"""Audit a best-effort publisher against the broker's delivery receipts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import MINUTE_MS, period_index
from rowtide.operators.capture import is_captured
from rowtide.operators.ordering import max_preceding, with_sliced_windows
from rowtide.rules import Profile
from rowtide.storage import materialize


def reconcile_deliveries(
    parsed: DataFrame, receipts: DataFrame, profile: Profile
) -> DataFrame:
    """Return the offsets whose delivery count differs from what the profile expects.

    ``finding`` is ``lost``, ``repeated``, ``unexpected`` (the profile excludes the record) or
    ``unknown`` (the offset is not in the log). Duplicate receipts count as one delivery.
    """
    delivered = (
        receipts.filter("log_offset IS NOT NULL")
        .groupBy("log_offset")
        .agg(
            F.count_distinct("receipt_no").alias("deliveries"),
            F.min("receipt_no").alias("first_receipt"),
        )
    )
    logged = parsed.select("log_offset", is_captured(profile).alias("expected"))
    return (
        logged.join(delivered, "log_offset", "full")
        .selectExpr(
            "log_offset",
            """CASE WHEN expected IS NULL THEN 'unknown'
                    WHEN expected AND deliveries IS NULL THEN 'lost'
                    WHEN expected AND deliveries > 1 THEN 'repeated'
                    WHEN NOT expected AND deliveries > 0 THEN 'unexpected' END AS finding""",
            "coalesce(deliveries, 0) AS deliveries",
            "first_receipt",
        )
        .filter("finding IS NOT NULL")
    )


def get_records_to_resend(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the records that ``reconcile_deliveries`` reported as lost."""
    return log.join(findings.filter("finding = 'lost'"), "log_offset", "left_semi")


def find_order_violations(keyed_records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the keys whose first deliveries spanned multiple partitions or were out of order.

    A record is ``overtaken`` if the broker acknowledged a later record with the same key before it.
    """
    first_receipts = (
        receipts.filter("log_offset IS NOT NULL")
        .groupBy("log_offset")
        .agg(
            F.min("receipt_no").alias("receipt_no"),
            F.min_by("partition_no", "receipt_no").alias("partition_no"),
        )
    )
    delivered = keyed_records.select("log_offset", "msg_key").join(
        first_receipts, "log_offset"
    )
    in_broker_order = with_sliced_windows(
        materialize(delivered),
        ["msg_key"],
        ["receipt_no", "log_offset"],
        furthest=max_preceding(F.col("log_offset")),
    )
    return (
        in_broker_order.groupBy("msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("partition_no").alias("partitions_used"),
            F.expr("count_if(furthest > log_offset) AS overtaken"),
        )
        .filter("overtaken > 0 OR partitions_used > 1")
    )


def compute_delivery_backlog(sent_records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the backlog of unacknowledged records for each minute with activity.

    A record's delivery time is its earliest ``acked_at``, but no earlier than its capture time.
    Records with no acknowledgement are ``unconfirmed``. ``waiting`` counts captured records that
    are delivered in a later minute, and ``waiting_since`` is their earliest capture time.

    Records are aggregated by minute first, so the time range bounds the size of the windows. The
    oldest waiting record is also the oldest of all records delivered later, which avoids a range
    join between records and minutes.
    """
    acks_by_offset = receipts.dropna(subset=["log_offset", "acked_at"]).groupBy(
        "log_offset"
    )
    records = sent_records.select("log_offset", "captured_at").join(
        acks_by_offset.agg(F.min("acked_at").alias("acked_at")), "log_offset", "left"
    )
    events = records.selectExpr(
        "*",
        "stack(2, false, captured_at, true, greatest(captured_at, acked_at)) AS (leaves, at)",
    ).filter("NOT leaves OR acked_at IS NOT NULL")
    minute_start = F.timestamp_millis(
        period_index(F.unix_millis("at"), MINUTE_MS) * MINUTE_MS
    )
    minute_stats = events.groupBy(minute_start.alias("minute_start")).agg(
        F.expr("count_if(NOT leaves) AS captured"),
        F.expr("count_if(leaves) AS delivered"),
        F.expr("count_if(acked_at IS NULL) AS lost"),
        F.expr("min(if(leaves, captured_at, NULL)) AS oldest"),
    )
    cumulative_window = Window.orderBy("minute_start")
    following_window = Window.orderBy(F.desc("minute_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog = F.sum(F.expr("captured - delivered - lost")).over(cumulative_window)
    return minute_stats.select(
        "minute_start",
        "captured",
        "delivered",
        backlog.alias("waiting"),
        F.when(backlog > 0, F.min("oldest").over(following_window)).alias(
            "waiting_since"
        ),
        F.sum("lost").over(cumulative_window).alias("unconfirmed"),
    )
