"""Jobs that publish the keyed change feed and return the contents of their sink."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.expressions import safe_folder_name
from rowtide.functions.times import day_of
from rowtide.operators.capture import route_records
from rowtide.operators.envelopes import parse_envelopes
from rowtide.plans.inputs import (
    DATABASE,
    LEGACY_PROFILE,
    MAIN_PROFILE,
    ORDER_DECIMALS,
    TYPED_FEEDS,
    Inputs,
    resolve_output_folder,
)
from rowtide.sinks.archive import DailyArchive, summarize_archive
from rowtide.sinks.buckets import (
    DEFAULT_BUCKETS,
    AtLeastOnceFiles,
    ExactlyOnceFiles,
    bucket_and_sort_log,
    verify_feed,
    with_stored_sequence,
)
from rowtide.sources.files import DEFAULT_BATCH_BYTES, FileSource
from rowtide.sources.kafka import BROKER_RECORD_SCHEMA, as_change_log
from rowtide.storage import save
from rowtide.streaming import feeds
from rowtide.streaming.ordered import OrderedStream, read_ordered_stream
from rowtide.streaming.runner import CATCH_UP, Schedule


def _publish_exactly_once(
    messages: OrderedStream,
    out: str | None,
    schedule: Schedule = CATCH_UP,
    monitors: feeds.Monitors = feeds.NO_MONITORS,
    lifted: tuple[str, ...] = (),
) -> DataFrame:
    """Publish the messages exactly once to ``out/feed`` and return the published feed."""
    spark = messages.sparkSession
    out = resolve_output_folder(spark, out)
    feeds.publish(
        messages, ExactlyOnceFiles(f"{out}/feed"), f"{out}/progress", schedule, monitors
    )
    return feeds.read_messages(spark, f"{out}/feed", lifted)


def _stream_typed_messages(inputs: Inputs, **options) -> OrderedStream:
    to_messages = feeds.make_typed_feed_transform(
        inputs.profile(MAIN_PROFILE), inputs.key_rules, ORDER_DECIMALS
    )
    return inputs.in_order(*TYPED_FEEDS, unify=to_messages, **options)


def publish_business_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream, decode and key the change log, then publish it exactly once, ordered per key."""
    inputs = Inputs(spark, data_dir)
    lifted = ("amount",)
    rules = inputs.profile(MAIN_PROFILE), inputs.catalog, inputs.key_rules
    log_stream = inputs.in_order("change_log", in_ranges=True, batch_bytes=batch_bytes)
    messages = log_stream.transform(feeds.business_messages, *rules, lifted)
    return _publish_exactly_once(messages, out, lifted=lifted).select(
        "log_offset", "topic", "bucket", "msg_key", "key_kind", "amount", "value"
    )


def publish_raw_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the legacy profile's raw changes, key them and publish them at least once."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    log_stream = inputs.in_order("change_log", in_ranges=True)
    messages = log_stream.transform(
        feeds.raw_messages, inputs.profile(LEGACY_PROFILE), inputs.key_rules
    )
    sink = AtLeastOnceFiles(f"{out}/feed")
    feeds.publish(messages, sink, f"{out}/progress", CATCH_UP)
    published_df = feeds.read_messages(spark, sink.path)
    return published_df.select(
        "log_offset", "topic", "bucket", "msg_key", "value"
    ).distinct()


def verify_published_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bring the raw feed in ``out`` up to date, then reconcile its files with the change log."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    publish_raw_feed(spark, data_dir, out)
    expected_df = feeds.raw_messages(
        inputs.log(), inputs.profile(LEGACY_PROFILE), inputs.key_rules
    )
    return verify_feed(
        feeds.read_messages(spark, f"{out}/feed"), expected_df, DEFAULT_BUCKETS
    )


def publish_typed_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the typed student, follow and order streams as one keyed feed."""
    published_df = _publish_exactly_once(
        _stream_typed_messages(Inputs(spark, data_dir)), out
    )
    return published_df.select("feed", "log_offset", "msg_key", "key_kind", "value")


def merge_streams_in_order(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
    complete: bool = True,
) -> DataFrame:
    """Publish the typed streams in global order, regardless of the lag between them.

    Pass ``complete=False`` if more files may arrive: records stay buffered for slower streams.
    """
    messages = _stream_typed_messages(
        Inputs(spark, data_dir), wait_for_all=True, complete=complete
    )
    published_df = with_stored_sequence(_publish_exactly_once(messages, out, schedule))
    return published_df.select("feed", "log_offset", "msg_key", "bucket", "key_seq")


def monitor_live_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the typed feed with audit, raw and debug monitors, and join their outputs."""
    out = resolve_output_folder(spark, out)
    join_keys = ["feed", "log_offset"]
    monitors = feeds.Monitors(f"{out}/raw", f"{out}/debug", f"{out}/audit")
    _publish_exactly_once(
        _stream_typed_messages(Inputs(spark, data_dir)), out, monitors=monitors
    )
    raw_df = spark.read.parquet(monitors.raw).selectExpr(
        *join_keys, "payload AS tapped"
    )
    debug_df = spark.read.parquet(monitors.debug).select(*join_keys, "line")
    audit_df = spark.read.parquet(f"{monitors.audit}/events").drop(
        "captured_at", "batch_id"
    )
    return audit_df.drop("failed").join(raw_df, join_keys).join(debug_df, join_keys)


def publish_across_schema_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Publish each student record with its source file's schema, to support schema evolution."""
    inputs = Inputs(spark, data_dir)
    lifted = ("budget", "mobile")
    # Schema changes are time-based, so files with different schemas may have overlapping offsets.
    student_stream = inputs.in_order("student_changes", accept_late=True)
    messages = student_stream.transform(
        lambda df: feeds.typed_records_to_messages(
            df, inputs.key_rules, "students", lifted=lifted
        )
    )
    published_df = _publish_exactly_once(messages, out, schedule, lifted=lifted)
    return published_df.select("log_offset", "msg_key", *lifted, "value")


def publish_self_described_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the change log, decoding decimals using only each record's embedded schema."""
    inputs = Inputs(spark, data_dir)
    lifted = ("amount",)
    messages = inputs.in_order("change_log").transform(
        lambda df: feeds.self_described_messages(df, inputs.key_rules, lifted=lifted)
    )
    published_df = _publish_exactly_once(messages, out, lifted=lifted)
    return published_df.select("log_offset", "msg_key", *lifted, "value")


def ingest_topic_partitions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Publish ``broker_records``, a table that mirrors multiple topic partitions, as one feed."""
    inputs = Inputs(spark, data_dir)
    source_cols = ("source_topic", "source_partition")
    source = FileSource(
        inputs.path("broker_records"), BROKER_RECORD_SCHEMA, offset="offset"
    )
    # Offsets are per partition, so a lower offset from a lagging partition is not late data.
    log_stream = read_ordered_stream(
        spark, source, in_ranges=True, accept_late=True
    ).transform(as_change_log)
    messages = log_stream.transform(
        feeds.raw_messages, inputs.profile(MAIN_PROFILE), inputs.key_rules
    )
    published_df = with_stored_sequence(
        _publish_exactly_once(messages, out, schedule), ("msg_key", *source_cols)
    )
    return published_df.selectExpr(
        *source_cols, "log_offset AS source_offset", "msg_key", "key_seq", "value"
    )


def snapshot_then_follow(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the initial student snapshot, then the incremental changes, with the same keys."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    sink = ExactlyOnceFiles(f"{out}/feed")
    feeds.publish_snapshot_then_changes(
        inputs.table("student_snapshot"),
        inputs.in_order("student_changes"),
        record_type=inputs.table("student_changes").schema,
        database=DATABASE,
        table=TYPED_FEEDS["student_changes"],
        topic="students",
        rules=inputs.key_rules,
        sink=sink,
        progress=f"{out}/progress",
        schedule=CATCH_UP,
        lifted=["stage"],
    )
    published_df = with_stored_sequence(
        feeds.read_messages(spark, sink.path, ["stage"])
    )
    return published_df.select("msg_key", "key_seq", "op", "log_offset", "stage")


def fan_out_monitors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fan out one read to the main sink and both monitors, and return daily counts per sink."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    sink = ExactlyOnceFiles(f"{out}/main")
    monitors = feeds.Monitors(raw=f"{out}/raw", debug=f"{out}/debug")
    log_stream = inputs.in_order("change_log", in_ranges=True)
    messages = log_stream.transform(feeds.unfiltered_messages, inputs.key_rules)
    feeds.publish(messages, sink, f"{out}/progress", CATCH_UP, monitors)

    def tag_with_sink(sink_name: str, df: DataFrame, key_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{sink_name}' AS sink", "captured_at", "log_offset", f"{key_expr} AS key"
        )

    outputs_df = (
        tag_with_sink("main", feeds.read_messages(spark, sink.path), "msg_key")
        .unionByName(tag_with_sink("raw", spark.read.parquet(monitors.raw), "NULL"))
        .unionByName(
            tag_with_sink(
                "debug",
                spark.read.parquet(monitors.debug),
                "get_json_object(line, '$.key')",
            )
        )
    )
    return outputs_df.groupBy("sink", day_of("captured_at").alias("day")).agg(
        F.count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.expr("if(sink = 'raw', NULL, count(DISTINCT key)) AS distinct_keys"),
    )


def ordered_partitions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the change log bucketed by key, with each bucket in arrival order."""
    inputs = Inputs(spark, data_dir)
    sorted_df = bucket_and_sort_log(
        inputs.table("change_log"), inputs.key_rules, buckets
    )
    saved_df = save(
        sorted_df, f"{resolve_output_folder(spark, out)}/messages", "bucket"
    )
    return with_stored_sequence(saved_df).select(
        "log_offset", "msg_key", "bucket", "key_seq"
    )


def route_all_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route the change log to all profiles in one pass, partitioning the output by topic."""
    inputs = Inputs(spark, data_dir)
    routed_df = route_records(inputs.keyed_log(), inputs.profiles.values())
    columns = ("profile", "log_offset", "topic", "msg_key")
    messages_df = routed_df.select(
        *columns, "payload", safe_folder_name(F.col("topic")).alias("feed")
    )
    return save(
        messages_df, f"{resolve_output_folder(spark, out)}/topics", "feed"
    ).select(*columns)


def _archive_whole_log(inputs: Inputs, out: str) -> DailyArchive:
    archive = DailyArchive(f"{out}/archive")
    day = day_of("captured_at")
    first_day, last_day = inputs.table("change_log").agg(F.min(day), F.max(day)).first()
    if first_day is not None:
        profile = inputs.profile(MAIN_PROFILE)
        archive.backfill(
            inputs.table("change_log"), profile, inputs.key_rules, first_day, last_day
        )
    return archive


def backfill_daily_archive(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    redo: date = date(2025, 3, 12),
) -> DataFrame:
    """Archive the full log by day and table, reprocess the ``redo`` day, and return a summary."""
    inputs = Inputs(spark, data_dir)
    archive = _archive_whole_log(inputs, resolve_output_folder(spark, out))
    log_df = inputs.table("change_log")
    profile = inputs.profile(MAIN_PROFILE)
    archive.backfill(log_df, profile, inputs.key_rules, redo, redo)
    return summarize_archive(archive.read(spark))


def replay_deleted_students(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive and index the log, then return the full change history of each deleted student."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out)
    archive = _archive_whole_log(inputs, out)
    index_df = save(archive.index(spark), f"{out}/index")
    students_df = archive.read(spark).filter(
        F.col("table") == TYPED_FEEDS["student_changes"]
    )
    deletes_df = parse_envelopes(students_df).filter(
        "op = 'd' AND image['id'] IS NOT NULL"
    )
    return archive.replay(index_df, deletes_df).select(
        "msg_key", "key_seq", "log_offset", "table_name", "payload"
    )
