"""Stream files in offset order, in batches of bounded size.

Spark batches a backlog of files by modification time, which copies or parallel writes can reorder.
Here the Spark stream carries only the paths of new files. Each micro-batch of paths (an *arrival*)
is split into offset ranges, and each range is read and dispatched as one batch. This also allows
each file to have its own schema, and multiple feeds to share one ordering.

Alongside Spark's checkpoint, ``_plans/<n>`` stores each arrival's batch plan and ``_done/<batch>``
marks each completed batch. A restart thus replays at most one batch, with the same ID and rows.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sources.files import DEFAULT_BATCH_BYTES, FileSource, estimate_parse_tasks
from rowtide.sources.spans import (
    OffsetSpan,
    trim_spans,
    plan_offset_ranges,
    find_oversized_overlaps,
)
from rowtide.storage import (
    exists,
    list_names,
    read_text,
    read_or_create_text,
    write_text,
)

OrderedBatchHandler = Callable[[DataFrame, int], None]

_EMPTY_OFFSET_RANGE = (1, 0)


def _identity_transform(records: DataFrame, feed: str) -> DataFrame:
    return records


@dataclass(frozen=True)
class OrderedStream:
    """A stream of offset-ordered batches from one or more file ``sources``, keyed by feed name.

    ``unify`` normalizes the records of each feed and schema to a common output schema.

    With ``in_ranges``, each batch is also range-partitioned by offset, so a sink can preserve the
    order without another shuffle. This requires a single source with a declared schema.

    With ``wait_for_all``, records are deferred until every feed has reached their offset, which
    preserves the order when a feed lags. ``complete`` indicates that no more files will arrive, so
    pending records are flushed once the job has caught up.

    A late file, with offsets its feed has already passed, fails the job unless ``accept_late``.
    """

    sparkSession: SparkSession
    sources: Mapping[str, FileSource]
    unify: Callable[[DataFrame, str], DataFrame] = _identity_transform
    batch_bytes: int = DEFAULT_BATCH_BYTES
    in_ranges: bool = False
    wait_for_all: bool = False
    complete: bool = False
    accept_late: bool = False

    def __post_init__(self):
        has_schema = [source.schema is not None for source in self.sources.values()]
        if self.in_ranges and has_schema != [True]:
            raise ValueError(
                "in_ranges needs exactly one source, with a declared schema"
            )

    def transform(self, func: Callable[..., DataFrame], *args) -> "OrderedStream":
        """Apply ``func`` as ``DataFrame.transform`` does. It must be a row-wise transformation."""
        unify = self.unify
        return replace(
            self, unify=lambda records, feed: func(unify(records, feed), *args)
        )

    def arrivals(self) -> DataFrame:
        path_streams = (
            source.arrivals(self.sparkSession).withColumn("feed", F.lit(feed))
            for feed, source in self.sources.items()
        )
        return reduce(DataFrame.union, path_streams)


def read_ordered_stream(
    spark: SparkSession, source: FileSource, **options
) -> OrderedStream:
    """Read a single log source as an ``OrderedStream``."""
    return OrderedStream(spark, {"log": source}, **options)


@dataclass(frozen=True)
class _Plan:
    """Batch plan for one arrival. Offsets above ``through`` are deferred to a later plan."""

    number: int = -1
    arrival: int | None = None
    first_batch: int = 0
    ranges: list[tuple[int, int]] = field(default_factory=list)
    spans: list[OffsetSpan] = field(default_factory=list)
    reached: dict[str, int] = field(default_factory=dict)
    through: int | None = None

    @classmethod
    def parse(cls, plan_json: str) -> "_Plan":
        plan_dict = json.loads(plan_json)
        return cls(
            **plan_dict | {"spans": [OffsetSpan(*span) for span in plan_dict["spans"]]}
        )

    @property
    def waiting(self) -> list[OffsetSpan]:
        return [span for span in trim_spans(self.spans, self.through) if span.size]

    def spans_within(self, start: int, end: int) -> list[OffsetSpan]:
        if (start, end) == _EMPTY_OFFSET_RANGE:
            return [span for span in self.spans if not span.size]
        return [
            span for span in self.spans if span.lowest <= end and span.highest >= start
        ]


class OrderedBatchDispatcher:
    """Split the arrivals of an ``OrderedStream`` into batches and pass each to ``handle_batch``."""

    def __init__(
        self, stream: OrderedStream, handle_batch: OrderedBatchHandler, progress: str
    ):
        self._stream = stream
        self._handle_batch = handle_batch
        self._progress = progress
        self._spark = stream.sparkSession
        plan_files = [
            name
            for name in list_names(self._spark, f"{progress}/_plans")
            if name.isdigit()
        ]
        self._plan = _Plan()
        if plan_files:
            self._plan = _Plan.parse(
                read_text(self._spark, self._plan_path(max(map(int, plan_files))))
            )

    def take(self, files_df: DataFrame, arrival_id: int) -> None:
        """Process the files in one micro-batch of ``OrderedStream.arrivals``."""
        paths_by_feed = defaultdict(list)
        for path, feed in files_df.collect():
            paths_by_feed[feed].append(path)
        self._finish_plan()
        if arrival_id != self._plan.arrival:
            self._follow(
                self._next_plan(paths_by_feed, arrival_id, self._stream.wait_for_all)
            )

    def release(self) -> None:
        """Flush all records that are still waiting on a lagging feed."""
        self._finish_plan()
        if self._plan.waiting:
            self._follow(self._next_plan({}, self._plan.arrival, wait=False))

    def _plan_path(self, plan_number: int) -> str:
        return f"{self._progress}/_plans/{plan_number}"

    def _follow(self, plan: _Plan) -> None:
        plan_json = read_or_create_text(
            self._spark, self._plan_path(plan.number), lambda: json.dumps(asdict(plan))
        )
        self._plan = _Plan.parse(plan_json)
        self._finish_plan()

    def _finish_plan(self) -> None:
        for batch_id, (start, end) in enumerate(
            self._plan.ranges, self._plan.first_batch
        ):
            if not exists(
                self._spark, marker_path := f"{self._progress}/_done/{batch_id}"
            ):
                self._handle_batch(self._read_range(start, end), batch_id)
                write_text(self._spark, marker_path, "")

    def _next_plan(
        self, paths_by_feed: Mapping[str, list[str]], arrival_id: int, wait: bool
    ) -> _Plan:
        stream, previous_plan = self._stream, self._plan
        spans = previous_plan.waiting
        max_offsets = dict(previous_plan.reached)
        for feed, paths in paths_by_feed.items():
            new_spans = stream.sources[feed].spans(self._spark, feed, paths)
            for span in new_spans:
                self._refuse_if_late(span)
                max_offsets[feed] = max(
                    max_offsets.get(feed, span.highest), span.highest
                )
            spans += self._untangled(new_spans)
        cutoff_offset = max(max_offsets.values(), default=None)
        if wait:
            cutoff_offset = (
                min(max_offsets.values())
                if max_offsets.keys() == stream.sources.keys()
                else None
            )
        ranges = (
            []
            if cutoff_offset is None
            else plan_offset_ranges(spans, stream.batch_bytes, cutoff_offset)
        )
        first_batch_id = previous_plan.first_batch + len(previous_plan.ranges)
        if paths_by_feed and not (first_batch_id or ranges):
            # Emit an empty first batch so the output tables are created as soon as input exists.
            ranges = [_EMPTY_OFFSET_RANGE]
            spans += [
                OffsetSpan(feed, paths[0], 0, *_EMPTY_OFFSET_RANGE)
                for feed, paths in paths_by_feed.items()
            ]
        return _Plan(
            previous_plan.number + 1,
            arrival_id,
            first_batch_id,
            ranges,
            spans,
            max_offsets,
            cutoff_offset,
        )

    def _refuse_if_late(self, span: OffsetSpan) -> None:
        offset_bounds = self._plan.reached.get(span.feed), self._plan.through
        if (
            not self._stream.accept_late
            and None not in offset_bounds
            and span.lowest <= min(offset_bounds)
        ):
            raise ValueError(
                f"{span.path} starts at offset {span.lowest}, but {min(offset_bounds)} has been passed;"
                " accept late files to publish it out of order"
            )

    def _untangled(self, spans: list[OffsetSpan]) -> list[OffsetSpan]:
        """Range-partition large groups of overlapping files once to avoid a rescan per batch."""
        output_spans = set(spans)
        for overlap_group in find_oversized_overlaps(spans, self._stream.batch_bytes):
            output_spans.difference_update(overlap_group)
            for feed, records in self._read_spans(overlap_group):
                source = self._stream.sources[feed]
                staging_path = f"{self._progress}/sorted/{uuid.uuid4().hex}"
                partitioned_df = records.repartitionByRange(
                    len(overlap_group), source.offset
                )
                partitioned_df.write.save(staging_path, source.format)
                output_spans.update(source.spans(self._spark, feed, [staging_path]))
        return sorted(output_spans)

    def _read_spans(self, spans: list[OffsetSpan]) -> list[tuple[str, DataFrame]]:
        """Read the given spans into one DataFrame per feed and schema."""
        feed_dfs = []
        for feed, source in self._stream.sources.items():
            if feed_spans := [span for span in spans if span.feed == feed]:
                is_pending, file_uri = F.lit(True), F.col("_metadata.file_path")
                path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
                for min_offset in {span.lowest for span in feed_spans if span.trimmed}:
                    trimmed_paths = [
                        span.path
                        for span in feed_spans
                        if span.trimmed and span.lowest == min_offset
                    ]
                    is_pending &= (F.col(source.offset) >= min_offset) | ~path.isin(
                        trimmed_paths
                    )
                source_dfs = source.read_files(
                    self._spark, [span.path for span in feed_spans]
                )
                feed_dfs += [
                    (feed, records.filter(is_pending)) for records in source_dfs
                ]
        return feed_dfs

    def _read_range(self, start: int, end: int) -> DataFrame:
        normalized_dfs = []
        for feed, records in self._read_spans(self._plan.spans_within(start, end)):
            offset_column = self._stream.sources[feed].offset
            records = records.filter(F.col(offset_column).between(start, end))
            if self._stream.in_ranges:
                records = records.repartitionByRange(offset_column)
            elif num_partitions := estimate_parse_tasks(records):
                records = records.repartition(num_partitions, offset_column)
            normalized_dfs.append(self._stream.unify(records, feed))
        return reduce(DataFrame.unionByName, normalized_dfs)
