"""Read CDC records from files: a stored table or a connector's landing directory."""

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rowtide.sources.schemas import CHANGE_LOG
from rowtide.sources.spans import OffsetSpan, trim_spans
from rowtide.storage import as_pattern, path_of, read_or_create_text

DEFAULT_BATCH_BYTES = 64 * 2**30

_MAX_TASKS_PER_SPLIT = 4
_MAX_CONCURRENT_SCHEMAS = 8
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# By default, Spark silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "100000d"


def estimate_parse_tasks(records: DataFrame) -> int | None:
    """Return the task count for JSON processing, or None if the input has enough splits.

    Records are small on disk but slow to parse or serialize, so an input with few splits would
    leave most cores idle. An input that already uses half of the cores is never repartitioned.
    """
    num_splits = records.rdd.getNumPartitions()
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    return (
        min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT)
        if 0 < 2 * num_splits < num_cores
        else None
    )


def repartition_if_needed(records: DataFrame, num_tasks: int | None) -> DataFrame:
    return records.repartition(num_tasks, "log_offset") if num_tasks else records


@dataclass(frozen=True)
class FileSource:
    """A source of records with an ``offset`` column, stored in one file or a directory tree.

    If ``schema`` is None, each file is read with its own schema. Streams do not discover partition
    columns. Offsets up to and including ``start_after`` are skipped. ``stream`` does not read in
    offset order; use ``streaming.ordered`` for that.
    """

    path: str
    schema: StructType | str | None = CHANGE_LOG
    format: str = "parquet"
    offset: str = "log_offset"
    start_after: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._from_start(spark.read.load(self.path, self.format, self.schema))

    def from_end(self, spark: SparkSession, marker_path: str) -> "FileSource":
        """Return a copy that skips the records present at the first call with ``marker_path``.

        The first call persists the current maximum offset. Restarts reuse it, so records that
        arrive while the job is down are not skipped.
        """

        def get_max_offset() -> str:
            max_offset = (
                self._offsets(spark, [self.path]).agg(F.max(self.offset)).first()[0]
            )
            return "" if max_offset is None else str(max_offset)

        saved_offset = read_or_create_text(spark, marker_path, get_max_offset)
        return replace(self, start_after=int(saved_offset) if saved_offset else None)

    def stream(
        self, spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream ``batch_bytes`` per batch by file modification time, for order-insensitive jobs."""
        reader = self._stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)
        return self._from_start(
            reader.load(self._stream_path(), self.format, self.schema)
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each file without opening it."""
        files_df = self._stream_reader(spark).load(
            self._stream_path(), "binaryFile", _BINARY_FILE_SCHEMA
        )
        return files_df.select("path")

    def spans(
        self, spark: SparkSession, feed: str, paths: Sequence[str]
    ) -> list[OffsetSpan]:
        """Return the offset span of each non-empty file, reading only the offset column."""
        offsets = self._offsets(spark, [*map(as_pattern, paths)])
        file_stats = offsets.groupBy("_metadata.file_path", "_metadata.file_size").agg(
            F.min(self.offset), F.max(self.offset), F.count_if(F.isnull(self.offset))
        )
        spans = []
        for uri, size, min_offset, max_offset, null_count in file_stats.collect():
            if null_count:
                raise ValueError(
                    f"{uri} holds {null_count} records without {self.offset}"
                )
            spans.append(OffsetSpan(feed, path_of(uri), size, min_offset, max_offset))
        return trim_spans(spans, self.start_after)

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
        """Read the given files into one DataFrame per distinct schema."""
        patterns = [*map(as_pattern, paths)]
        if self.schema is not None or len(patterns) == 1:
            return [spark.read.load(patterns, self.format, self.schema)]

        @inheritable_thread_target(spark)
        def infer_schema(pattern: str) -> StructType:
            return spark.read.load(pattern, self.format).schema

        by_schema = defaultdict(list)
        with ThreadPoolExecutor(_MAX_CONCURRENT_SCHEMAS) as pool:
            for pattern, schema in zip(patterns, pool.map(infer_schema, patterns)):
                by_schema[schema].append(pattern)
        return [
            spark.read.load(group, self.format, schema)
            for schema, group in by_schema.items()
        ]

    def _offsets(self, spark: SparkSession, patterns: list[str]) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        return reader.load(patterns, self.format, f"`{self.offset}` BIGINT")

    def _from_start(self, records: DataFrame) -> DataFrame:
        if self.start_after is None:
            return records
        return records.filter(F.col(self.offset) > self.start_after)

    def _stream_reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFileAge=_UNLIMITED_FILE_AGE, recursiveFileLookup=True
        )

    def _stream_path(self) -> str:
        # Spark only streams directories and globs, so convert a single file's path to a glob.
        return re.sub(rf"\.({re.escape(self.format)})\Z", r".{\1}", self.path)
