"""Utilities for the cluster's shared file system and for materializing intermediate results.

These functions never overwrite data. Output is published by renaming, so the file system must
support atomic directory renames, as HDFS, hierarchical cloud stores and local disks do.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def path_of(uri: str) -> str:
    """Decode a percent-encoded URI, such as Spark reports for input files, into a path."""
    return unquote(uri)


def as_pattern(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"{target} was published by another writer")
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, path)[1], destination):
        raise OSError(f"could not rename {path} to {target}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, which must not already exist, and return its URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return get_uri(spark, path)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to ``path`` if the block succeeds.

    Spark's readers skip names that start with an underscore, so they never see partial output.
    Output from a failed attempt stays hidden.
    """
    parent = path.rstrip("/").rpartition("/")[0]
    staging_path = f"{parent}/_attempt-{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, path)


def read_or_create_text(
    spark: SparkSession, path: str, decide: Callable[[], str]
) -> str:
    """Read the text at ``path``, first creating it from ``decide()`` if it does not exist."""
    if not exists(spark, path):
        with published(spark, path) as staging_path:
            write_text(spark, staging_path, decide())
    return read_text(spark, path)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory shared by all executors and deleted on application exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    folder = f"{shared_dir.rstrip('/')}/rowtide-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def save(rows: DataFrame, path: str, *folders: str) -> DataFrame:
    """Write a new Parquet table partitioned by the columns in ``folders`` and read it back."""
    rows.write.partitionBy(*folders).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark plans their joins using the table's actual size.
    """
    return save(rows, f"{scratch_folder(rows.sparkSession, 'step')}/rows")


class IntermediateTables:
    """Intermediate tables for one loop iteration, which can be deleted before the job ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "pass")

    def materialize(self, rows: DataFrame) -> DataFrame:
        return save(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def free(self) -> None:
        """Delete this instance's scratch directory."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)


def materialize_with_metrics(
    table: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``table`` and compute the named aggregate metrics during the same write."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize_fn(table.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block that runs several actions on them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
