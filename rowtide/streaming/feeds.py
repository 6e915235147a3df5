"""CDC feeds: stream change events, key them by business entity and publish them in order.

A feed is a stream of *messages* (``log_offset``, ``topic``, ``msg_key``, ``key_kind``, ``value``)
passed to ``publish``. The functions that build messages also work on batch DataFrames. There is no
watermark, and late or malformed records are still published.

The ``lifted`` argument lists row image fields to promote to top-level columns alongside ``op``, so
readers can access them without parsing the message value.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators.capture import filter_captured
from rowtide.operators.changes import change_records, check_typed
from rowtide.operators.envelopes import parse_envelopes, published_payload
from rowtide.operators.keys import with_business_key
from rowtide.operators.monitors import audit_columns, audit_metrics, format_debug_line
from rowtide.operators.render import (
    NO_DECIMAL_FIELDS,
    DecimalFields,
    to_parsed_envelopes,
)
from rowtide.operators.rewrite import rewrite_envelopes
from rowtide.operators.self_described import rewrite_self_described
from rowtide.operators.snapshots import get_latest_images
from rowtide.rules import Catalog, KeyRules, Profile
from rowtide.sinks.batches import commit_batch
from rowtide.sinks.buckets import with_stored_place
from rowtide.sinks.swaps import read_current
from rowtide.storage import cached, read_or_create_text
from rowtide.streaming.ordered import OrderedStream
from rowtide.streaming.runner import (
    KEEP_RUNNING,
    Schedule,
    Stream,
    claim_outputs,
    run_stream,
)

logger = logging.getLogger(__name__)

SNAPSHOT_BATCH_ID = -1

# Lineage columns. The first two are always present; the rest depend on the source.
_ORIGIN_COLUMNS = (
    "log_offset",
    "captured_at",
    "feed",
    "source_topic",
    "source_partition",
)
_MONITOR_COLUMNS = ("payload", "is_envelope", "findings")
_STORED_MESSAGE_SCHEMA = (
    "log_offset BIGINT, captured_at TIMESTAMP, feed STRING, source_topic STRING,"
    " source_partition INT, topic STRING, msg_key STRING, key_kind STRING, op STRING, value STRING,"
    " batch_id BIGINT, bucket INT"
)


class Sink(Protocol):
    """Feed destination. ``batch_folders`` lists directories where committed batch IDs are skipped.

    ``in_ranges`` indicates that ``messages`` is already range-partitioned by offset.
    """

    batch_folders: tuple[str, ...]

    def write(
        self, messages: DataFrame, batch_id: int, in_ranges: bool = False
    ) -> None: ...


def _get_origin_columns(rows: DataFrame) -> list[str]:
    return [name for name in _ORIGIN_COLUMNS if name in rows.columns]


@dataclass(frozen=True)
class Monitors:
    """Optional side outputs for a feed, each enabled by setting its output directory.

    ``raw`` stores the original payloads, and ``debug`` stores one JSON line per message. ``audit``
    stores an ``events`` table with each message's key, table, size and warnings, and a ``totals``
    table with per-batch aggregates.
    """

    raw: str | None = None
    debug: str | None = None
    audit: str | None = None

    @property
    def batch_folders(self) -> tuple[str, ...]:
        return tuple(folder for folder in (self.raw, self.debug, self.audit) if folder)

    def write(self, messages: DataFrame, batch_id: int) -> None:
        origin_columns = _get_origin_columns(messages)
        if self.raw:
            commit_batch(
                messages.select(*origin_columns, "payload"), self.raw, batch_id
            )
        if self.debug:
            line = format_debug_line(
                F.col("msg_key"), F.col("value"), F.col("is_envelope")
            )
            commit_batch(
                messages.select(*origin_columns, line.alias("line")),
                self.debug,
                batch_id,
            )
        if self.audit:
            events_df = messages.select(
                *origin_columns, "msg_key", "key_kind", "findings.*"
            )
            commit_batch(events_df, f"{self.audit}/events", batch_id)
            commit_batch(
                events_df.agg(*audit_metrics()), f"{self.audit}/totals", batch_id
            )


NO_MONITORS = Monitors()


def _to_keyed_messages(
    envelopes_df: DataFrame, rules: KeyRules, topic: str, lifted: Sequence[str] = ()
) -> DataFrame:
    return with_business_key(envelopes_df, rules).select(
        *_get_origin_columns(envelopes_df),
        F.lit(topic).alias("topic"),
        "msg_key",
        "key_kind",
        "op",
        *(F.col("image")[name].alias(name) for name in lifted),
        "value",
        "payload",
        "is_envelope",
        F.struct(*audit_columns()).alias("findings"),
    )


def business_messages(
    log: DataFrame,
    profile: Profile,
    catalog: Catalog,
    rules: KeyRules,
    lifted: Sequence[str] = (),
) -> DataFrame:
    """Filter the log by profile and convert it to business envelopes with decoded decimals."""
    rewritten_df = rewrite_envelopes(
        filter_captured(parse_envelopes(log), profile), catalog
    )
    return _to_keyed_messages(rewritten_df, rules, profile.topic, lifted)


def self_described_messages(
    log: DataFrame,
    rules: KeyRules,
    profile: Profile | None = None,
    lifted: Sequence[str] = (),
) -> DataFrame:
    """Convert a batch of records with embedded schemas to business envelopes, without a catalog."""
    rewritten_df = rewrite_self_described(log)
    if profile is None:
        return _to_keyed_messages(rewritten_df, rules, "changes", lifted)
    return _to_keyed_messages(
        filter_captured(rewritten_df, profile), rules, profile.topic, lifted
    )


def raw_messages(log: DataFrame, profile: Profile, rules: KeyRules) -> DataFrame:
    """Filter the log by profile and build messages with the original payloads."""
    filtered_df = filter_captured(parse_envelopes(log), profile)
    return _to_keyed_messages(
        filtered_df.withColumn("value", published_payload()), rules, profile.topic
    )


def unfiltered_messages(
    log: DataFrame, rules: KeyRules, topic: str = "changes"
) -> DataFrame:
    """Convert every log record to a message with its original payload."""
    return _to_keyed_messages(
        parse_envelopes(log).withColumn("value", published_payload()), rules, topic
    )


def typed_records_to_messages(
    records: DataFrame,
    rules: KeyRules,
    topic: str,
    decimal_fields: DecimalFields = NO_DECIMAL_FIELDS,
    lifted: Sequence[str] = (),
) -> DataFrame:
    """Convert typed records to business envelopes, with the same columns for any record schema."""
    envelopes_df = to_parsed_envelopes(records, rules, decimal_fields, lifted)
    return _to_keyed_messages(envelopes_df, rules, topic, lifted)


def make_typed_feed_transform(
    profile: Profile, rules: KeyRules, decimal_fields: DecimalFields = NO_DECIMAL_FIELDS
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a transform that filters a named ``feed`` by profile and converts it to messages."""

    def to_messages(records: DataFrame, feed: str) -> DataFrame:
        filtered_df = filter_captured(records, profile).withColumn("feed", F.lit(feed))
        return typed_records_to_messages(
            filtered_df, rules, profile.topic, decimal_fields
        )

    return to_messages


def publish(
    messages: Stream,
    sink: Sink,
    progress: str,
    schedule: Schedule = KEEP_RUNNING,
    monitors: Monitors = NO_MONITORS,
) -> None:
    """Publish a stream of messages to the sink and the monitors.

    Each batch is read and rendered once for all outputs, which share a single checkpoint.
    A batch is cached only if monitors also read it, or if the sink must sample it for sorting.
    Listeners receive each batch's ``messages`` and ``error_keys`` in the ``feed`` observed metrics.
    """
    is_ordered = isinstance(messages, OrderedStream)
    in_ranges = is_ordered and messages.in_ranges
    cache_context = nullcontext if in_ranges and not monitors.batch_folders else cached

    def observe_metrics(rows: DataFrame) -> DataFrame:
        projected_df = rows if monitors.batch_folders else rows.drop(*_MONITOR_COLUMNS)
        error_keys = F.expr("count_if(key_kind = 'error') AS error_keys")
        return projected_df.observe("feed", F.expr("count(*) AS messages"), error_keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cache_context(
            observe_metrics(batch_df) if is_ordered else batch_df
        ) as output_df:
            sink.write(output_df.drop(*_MONITOR_COLUMNS), batch_id, in_ranges)
            monitors.write(output_df, batch_id)
        logger.info("published batch %d", batch_id)

    claim_outputs(
        messages.sparkSession, progress, (*sink.batch_folders, *monitors.batch_folders)
    )
    run_stream(
        messages if is_ordered else observe_metrics(messages),
        write_batch,
        progress,
        schedule,
    )


def read_messages(
    spark: SparkSession, path: str, lifted: Sequence[str] = ()
) -> DataFrame:
    """Read messages from a file sink, with their ``batch_id``, ``bucket`` and storage position."""
    schema = ", ".join(
        [_STORED_MESSAGE_SCHEMA, *(f"`{name}` STRING" for name in lifted)]
    )
    return read_current(spark, path, schema, with_stored_place)


def publish_snapshot_then_changes(
    snapshot: DataFrame,
    changes: Stream,
    *,
    record_type: StructType,
    database: str,
    table: str,
    topic: str,
    rules: KeyRules,
    sink: Sink,
    progress: str,
    schedule: Schedule = KEEP_RUNNING,
    decimal_fields: DecimalFields = NO_DECIMAL_FIELDS,
    lifted: Sequence[str] = (),
) -> None:
    """Publish a table snapshot as read events, then stream its changes with schema ``record_type``.

    The snapshot is published as batch -1 before the stream starts, and is not repeated on restart.
    """

    def to_messages(records: DataFrame) -> DataFrame:
        return typed_records_to_messages(records, rules, topic, decimal_fields, lifted)

    def publish_snapshot() -> str:
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in record_type
        }
        source_values = {"db": database, "table": table}
        source = F.struct(
            *(
                F.lit(source_values.get(field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in record_type["source"].dataType
            )
        )
        read_events_df = get_latest_images(snapshot, "read_no").withColumns(
            null_columns | {"op": F.lit("r"), "source": source, "after": F.col("image")}
        )
        # Snapshot read events have no offsets, so any partitioning satisfies the ordering.
        sink.write(
            to_messages(read_events_df).drop(*_MONITOR_COLUMNS),
            SNAPSHOT_BATCH_ID,
            in_ranges=True,
        )
        return table

    spark = snapshot.sparkSession
    claim_outputs(spark, progress, sink.batch_folders)
    read_or_create_text(spark, f"{progress}/_snapshot_published", publish_snapshot)
    valid_changes = changes.transform(check_typed, database, table).transform(
        change_records
    )
    publish(valid_changes.transform(to_messages), sink, progress, schedule)
