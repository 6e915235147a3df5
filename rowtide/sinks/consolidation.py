"""Small-file compaction for streaming feeds.

Each run of consecutive small files in a bucket is merged into one file at the position of the
run's first file, which preserves the layout and storage order. Batch directories are retained
because the feed uses them to track committed batches.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, groupby
from operator import call
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide import storage
from rowtide.sinks.buckets import (
    FILE_NAME_PATTERN,
    get_feed_compression,
    with_stored_place,
)
from rowtide.sinks.swaps import FileSwap, finish_swap, swapping

DEFAULT_TARGET_BYTES = 256 * 2**20

_FEED_FILE_PATTERN = re.compile(rf"batch_id=(-?\d+)/bucket=(\d+)/{FILE_NAME_PATTERN}\Z")


class _FeedFile(NamedTuple):
    bucket: int
    place: tuple[int, int, int]
    path: str
    size: int


def compact_feed(
    spark: SparkSession, feed: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> dict[str, int]:
    """Compact the small files in all committed batches of an exactly-once feed.

    Files of ``target_bytes`` or more are skipped, and the inputs to a merged file total at most
    twice that size. Safe to run while the feed is writing. Returns the file counts and total bytes
    before and after compaction.
    """
    finish_swap(spark, feed)
    files_before = files_after = _list_files(spark, feed)
    if runs := [
        run for run in _group_small_files(files_before, target_bytes) if len(run) > 1
    ]:
        with swapping(spark, feed) as swap:
            _merge_file_groups(spark, feed, runs, swap)
        last_batch_id = max(file.place[0] for file in files_before)
        files_after = [
            file for file in _list_files(spark, feed) if file.place[0] <= last_batch_id
        ]
    return {
        "files_before": len(files_before),
        "bytes_before": sum(file.size for file in files_before),
        "files_after": len(files_after),
        "bytes_after": sum(file.size for file in files_after),
    }


def _list_files(spark: SparkSession, feed: str) -> list[_FeedFile]:
    """List the feed's files, sorted by bucket and then by storage order."""
    listing_df = spark.read.load(feed, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    files = []
    for path, size in listing_df.collect():
        if match := _FEED_FILE_PATTERN.search(path):
            batch_id, bucket, task_id, file_index = map(int, match.groups())
            files.append(
                _FeedFile(bucket, (batch_id, task_id, file_index), match[0], size)
            )
    return sorted(files)


def _group_small_files(
    files: list[_FeedFile], target_bytes: int
) -> Iterator[list[_FeedFile]]:
    for (_, is_small), adjacent_files in groupby(
        files, lambda f: (f.bucket, f.size < target_bytes)
    ):
        run, run_bytes = [], 0
        for file in adjacent_files if is_small else ():
            run.append(file)
            run_bytes += file.size
            if run_bytes >= target_bytes:
                yield run
                run, run_bytes = [], 0
        yield run


def _merge_file_groups(
    spark: SparkSession, feed: str, runs: list[list[_FeedFile]], swap: FileSwap
) -> None:
    """Merge the runs concurrently, using one Spark job per run to avoid a shuffle."""
    schema = _read(spark.read.option("mergeSchema", True), feed, chain(*runs)).schema
    folders = [f"{swap.new}/_merged/run={run_index}" for run_index in range(len(runs))]
    # Wrap each job separately, because concurrent jobs must not share Spark local properties.
    jobs = [
        inheritable_thread_target(spark)(
            partial(_write_file_group, spark, feed, run, schema, folder)
        )
        for run, folder in zip(runs, folders)
    ]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(pool.map(call, jobs))
    for run, folder in zip(runs, folders):
        target_path = _replacement_path(run[0])
        (part_file,) = (
            name
            for name in storage.list_names(spark, folder)
            if name.startswith("part")
        )
        storage.move(spark, f"{folder}/{part_file}", f"{swap.new}/{target_path}")
        swap.replace([file.path for file in run], target_path)


def _write_file_group(
    spark: SparkSession,
    feed: str,
    run: list[_FeedFile],
    schema: StructType,
    folder: str,
) -> None:
    """Write a run as one file, re-sorted into storage order because Spark scans files by size."""
    batch_folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
    batch_id = F.substring_index(batch_folder, "=", -1).cast("bigint")
    df = _read(spark.read.schema(schema), feed, run).withColumn("_batch", batch_id)
    sort_cols = ("_batch", "_task", "_file", "_row")
    (
        with_stored_place(df)
        .coalesce(1)
        .sortWithinPartitions(*sort_cols)
        .drop(*sort_cols)
        .write.option("maxRecordsPerFile", 0)
        .parquet(folder, compression=get_feed_compression(spark))
    )


def _read(reader: DataFrameReader, feed: str, files: Iterable[_FeedFile]) -> DataFrame:
    patterns = (storage.as_pattern(f"{feed}/{file.path}") for file in files)
    return reader.parquet(*patterns, recursiveFileLookup=True)


def _replacement_path(first_file: _FeedFile) -> str:
    """Return a unique path that sorts like ``first_file``, so running scans can't confuse them."""
    folder, (_, task_id, file_index) = (
        first_file.path.rpartition("/")[0],
        first_file.place,
    )
    return f"{folder}/part-{task_id:05d}-{uuid.uuid4()}.c{file_index:03d}.parquet"
