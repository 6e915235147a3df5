"""Run the feeds and the ready-made jobs.

Settings may be kept in a file per environment and passed as @file, for example
"rowtide publish-business @production.args".
"""

import argparse
import inspect
import json
import logging
import shlex
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from rowtide.operators.render import DecimalFields
from rowtide.plans.inputs import Inputs
from rowtide.plans.registry import JOBS
from rowtide.session import build_session
from rowtide.sinks.archive import DailyArchive
from rowtide.sinks.buckets import DEFAULT_BUCKETS, AtLeastOnceFiles, ExactlyOnceFiles
from rowtide.sinks.consolidation import DEFAULT_TARGET_BYTES, compact_feed
from rowtide.sinks.kafka import KafkaSink
from rowtide.sinks.tables import SnapshotTable
from rowtide.sources.files import DEFAULT_BATCH_BYTES, FileSource
from rowtide.sources.kafka import KafkaSource
from rowtide.streaming import feeds
from rowtide.streaming.ordered import OrderedStream
from rowtide.streaming.runner import KEEP_RUNNING, Schedule, Stream

_KAFKA = "kafka://"


def _create_ordered_stream(
    spark: SparkSession,
    settings: argparse.Namespace,
    sources: dict[str, FileSource],
    **options,
) -> OrderedStream:
    if settings.from_end:
        sources = {
            name: source.from_end(spark, f"{settings.progress}/_start_of_{name}")
            for name, source in sources.items()
        }
    options |= {
        "batch_bytes": settings.batch_bytes,
        "accept_late": settings.accept_late,
    }
    return OrderedStream(spark, sources, **options)


def _get_log_file_sources(settings: argparse.Namespace) -> dict[str, FileSource]:
    return {"log": FileSource(settings.log, format=settings.format)}


def _create_log_stream(spark: SparkSession, settings: argparse.Namespace) -> Stream:
    if not settings.log.startswith(_KAFKA):
        return _create_ordered_stream(
            spark, settings, _get_log_file_sources(settings), in_ranges=True
        )
    servers, _, topics = settings.log.removeprefix(_KAFKA).partition("/")
    return KafkaSource(
        servers, topics, "latest" if settings.from_end else "earliest"
    ).stream(spark)


def _publish(
    messages: Stream, settings: argparse.Namespace, best_effort: bool = False
) -> None:
    if settings.out.startswith(_KAFKA):
        servers = settings.out.removeprefix(_KAFKA)
        sink = KafkaSink(servers, settings.partitions, idempotent=not best_effort)
    else:
        files = AtLeastOnceFiles if best_effort else ExactlyOnceFiles
        sink = files(settings.out, settings.partitions or DEFAULT_BUCKETS)
    pace = Schedule(
        settings.interval, settings.catch_up, settings.restarts, settings.restart_delay
    )
    monitors = feeds.Monitors(settings.raw_out, settings.debug_out, settings.audit_out)
    feeds.publish(messages, sink, settings.progress, pace, monitors)


def publish_business(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Publish a log as readable, keyed envelopes; to files exactly once."""
    rules = Inputs(spark, settings.rules)
    step = (
        feeds.business_messages,
        rules.profile(settings.profile),
        rules.catalog,
        rules.key_rules,
    )
    _publish(_create_log_stream(spark, settings).transform(*step), settings)


def publish_self_described(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Like publish-business, for files whose records carry their schemas. Needs no catalog."""
    rules = Inputs(spark, settings.rules)
    step = (
        feeds.self_described_messages,
        rules.key_rules,
        rules.profile(settings.profile),
    )
    _publish(
        _create_ordered_stream(
            spark, settings, _get_log_file_sources(settings)
        ).transform(*step),
        settings,
    )


def publish_raw(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Publish a log keyed but untouched, at least once."""
    rules = Inputs(spark, settings.rules)
    step = feeds.raw_messages, rules.profile(settings.profile), rules.key_rules
    _publish(
        _create_log_stream(spark, settings).transform(*step), settings, best_effort=True
    )


def publish_typed(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Publish folders of typed records as one feed of keyed envelopes; to files exactly once."""
    rules = Inputs(spark, settings.rules)
    decimal_fields = DecimalFields(
        {name: int(scale) for name, scale in settings.bytes_decimal},
        tuple(settings.text_decimal),
    )
    messages = _create_ordered_stream(
        spark,
        settings,
        {name: FileSource(folder, schema=None) for name, folder in settings.feed},
        unify=feeds.make_typed_feed_transform(
            rules.profile(settings.profile), rules.key_rules, decimal_fields
        ),
        wait_for_all=settings.wait_for_all,
        complete=settings.complete,
    )
    _publish(messages, settings)


def consolidate(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Merge a feed's small files into large ones; print its files and bytes before and after."""
    print(json.dumps(compact_feed(spark, settings.out, settings.target_bytes)))


def backfill(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Archive a range of days of a stored log, replacing what the archive held for them."""
    rules = Inputs(spark, settings.rules)
    DailyArchive(settings.out).backfill(
        FileSource(settings.log).read(spark),
        rules.profile(settings.profile),
        rules.key_rules,
        settings.first_day,
        settings.last_day,
    )


def run(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder and add what it returns to OUT/result."""
    job = JOBS[settings.job]
    results = SnapshotTable(f"{settings.out}/result")
    folder = {"out": settings.out} if "out" in inspect.signature(job).parameters else {}
    results.commit(
        job(spark, settings.data, **folder), results.latest_version(spark) + 1
    )


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)

    def require(self, option: str, description: str, parse=str) -> None:
        def setting(text: str):
            if not text.strip():
                raise argparse.ArgumentTypeError("must not be blank")
            return parse(text)

        self.add_argument(option, required=True, type=setting, help=description)

    def add_rules(self) -> None:
        self.require(
            "--rules", "folder with key_rules, capture_rules and column_catalog"
        )
        self.require("--profile", "the deployment whose tables and topic to use")

    def add_feed(self) -> None:
        self.add_rules()
        self.require("--out", "output folder, or kafka://SERVERS")
        self.require("--progress", "shared folder in which progress is saved")
        self.add_argument(
            "--partitions", type=int, help="a folder's buckets or topic's partitions"
        )
        self.add_argument(
            "--from-end", action="store_true", help="skip history on the first start"
        )
        self.add_argument(
            "--catch-up", action="store_true", help="stop when nothing is waiting"
        )
        self.add_argument(
            "--accept-late",
            action="store_true",
            help="publish overtaken files instead of failing",
        )
        self.add_argument(
            "--raw-out", help="folder for a copy of the payloads as they arrived"
        )
        self.add_argument("--debug-out", help="folder for one JSON line per message")
        self.add_argument(
            "--audit-out", help="folder for an audit row per message, and totals"
        )
        for option, default, description in (
            (
                "--batch-bytes",
                DEFAULT_BATCH_BYTES,
                "most bytes of input files in one batch",
            ),
            ("--interval", KEEP_RUNNING.interval_seconds, "seconds between batches"),
            ("--restarts", KEEP_RUNNING.restarts, "restarts after failures"),
            (
                "--restart-delay",
                KEEP_RUNNING.restart_delay_seconds,
                "seconds before a restart",
            ),
        ):
            self.add_argument(
                option, type=int, default=default, help=f"{description} ({default})"
            )

    def add_log_feed(
        self, log: str = "landing folder, or kafka://SERVERS/TOPIC_PATTERN"
    ) -> None:
        self.add_feed()
        self.require("--log", log)
        self.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "json")
        )

    def add_typed_feed(self) -> None:
        self.add_feed()
        add = partial(self.add_argument, action="append", default=[])
        add(
            "--feed",
            nargs=2,
            required=True,
            metavar=("NAME", "FOLDER"),
            help="a table's records",
        )
        add(
            "--bytes-decimal",
            nargs=2,
            metavar=("FIELD", "SCALE"),
            help="a decimal held as bytes",
        )
        add("--text-decimal", metavar="FIELD", help="a decimal held as text")
        flag = partial(self.add_argument, action="store_true")
        flag(
            "--wait-for-all",
            help="hold records back until every table has reached their offset",
        )
        flag(
            "--complete",
            help="with --catch-up: no more files will come, so hold nothing back",
        )


def parse_settings(arguments: Sequence[str] | None) -> argparse.Namespace:
    """Read a command line. Missing or blank settings end the program before Spark starts."""
    parser = _Parser(prog="rowtide", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action) -> _Parser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(publish_business).add_log_feed()
    command(publish_raw).add_log_feed()
    command(publish_self_described).add_log_feed("landing folder")
    command(publish_typed).add_typed_feed()

    merging = command(consolidate)
    merging.require("--out", "folder of the feed")
    merging.add_argument(
        "--target-bytes", type=int, default=DEFAULT_TARGET_BYTES, help="file size"
    )

    archive = command(backfill)
    archive.add_rules()
    archive.require("--log", "the stored log")
    archive.require("--out", "folder of the archive")
    archive.require("--first-day", "first UTC day, as 2025-03-12", date.fromisoformat)
    archive.require("--last-day", "last UTC day, included", date.fromisoformat)

    job = command(run)
    job.add_argument("job", choices=JOBS, metavar="JOB", help="one of: %(choices)s")
    job.require("--data", "folder with the input tables")
    job.require("--out", "folder for the job's tables and result")

    settings = parser.parse_args(arguments)
    if settings.out.startswith(_KAFKA) and not getattr(settings, "partitions", None):
        parser.error(
            "publishing to Kafka needs --partitions, the topic's partition count"
        )
    return settings


def main(arguments: Sequence[str] | None = None) -> None:
    settings = parse_settings(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    settings.action(SparkSession.getActiveSession() or build_session(), settings)
