"""Replace a table's files or directories without readers ever seeing both old and new data.

A swap is staged in a hidden directory ``_swaps/<n>``, where ``new`` holds the replacements in the
table's layout and ``journal`` lists the steps. Publishing that directory commits the swap. Each
step then moves its old paths to ``retired`` and one new path into place. The next writer completes
an interrupted swap; until then, ``read_current`` reads the table as if the swap had completed.

Nothing is deleted, so expire ``retired`` with a storage retention policy. Only one writer may swap
a table at a time. Avoid scanning during the moves, as files may disappear mid-scan.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rowtide import storage


@dataclass
class FileSwap:
    """A staged swap. Write replacements under ``new``, then register their table-relative paths."""

    new: str
    steps: list[tuple[Sequence[str], str | None]] = field(default_factory=list)

    def replace(self, old_paths: Sequence[str], new_path: str | None = None) -> None:
        self.steps.append((old_paths, new_path))


@contextmanager
def swapping(spark: SparkSession, table: str) -> Iterator[FileSwap]:
    """Yield a swap to stage, then commit and apply it if the block succeeds."""
    finish_swap(spark, table)
    swap_id = max(_list_swap_ids(spark, table), default=0) + 1
    with storage.published(spark, f"{table}/_swaps/{swap_id}") as staging_dir:
        swap = FileSwap(f"{staging_dir}/new")
        yield swap
        storage.write_text(spark, f"{staging_dir}/journal", json.dumps(swap.steps))
    finish_swap(spark, table)


def finish_swap(spark: SparkSession, table: str) -> None:
    """Apply any remaining steps of the latest swap."""
    if not (swap_dir := _find_pending_swap(spark, table)):
        return
    for old_paths, new_path in _get_remaining_steps(spark, swap_dir):
        for path in old_paths:
            storage.move(spark, f"{table}/{path}", f"{swap_dir}/retired/{path}")
        if new_path:
            storage.move(spark, f"{swap_dir}/new/{new_path}", f"{table}/{new_path}")
    storage.write_text(spark, f"{swap_dir}/done", "")


def read_current(
    spark: SparkSession,
    table: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a Parquet table as if its latest swap had completed.

    ``transform`` is applied to each scan separately, so it can access file metadata columns.
    """
    if not (swap_dir := _find_pending_swap(spark, table)):
        return transform(spark.read.schema(schema).parquet(table))
    steps = _get_remaining_steps(spark, swap_dir)
    root = storage.path_of(storage.get_uri(spark, table))
    replaced_paths = {
        _split_path(f"{root}/{path}") for old_paths, _ in steps for path in old_paths
    }

    def is_retained(file: str) -> bool:
        parts = _split_path(file)
        return not any(
            parts[: depth + 1] in replaced_paths for depth in range(len(parts))
        )

    input_files = map(
        storage.path_of, spark.read.schema(schema).parquet(table).inputFiles()
    )
    retained_files = map(storage.as_pattern, filter(is_retained, input_files))
    df = transform(
        spark.read.schema(schema).option("basePath", table).parquet(*retained_files)
    )
    if any(new_path for _, new_path in steps):
        df = df.unionByName(
            transform(spark.read.schema(schema).parquet(f"{swap_dir}/new"))
        )
    return df


def _split_path(path: str) -> tuple[str, ...]:
    return tuple(filter(None, path.split("/")))


def _list_swap_ids(spark: SparkSession, table: str) -> list[int]:
    return [
        int(name)
        for name in storage.list_names(spark, f"{table}/_swaps")
        if name.isdigit()
    ]


def _find_pending_swap(spark: SparkSession, table: str) -> str | None:
    if swap_ids := _list_swap_ids(spark, table):
        swap_dir = f"{table}/_swaps/{max(swap_ids)}"
        if not storage.exists(spark, f"{swap_dir}/done"):
            return swap_dir
    return None


def _get_remaining_steps(
    spark: SparkSession, swap_dir: str
) -> list[tuple[list[str], str | None]]:
    return [
        (
            [
                path
                for path in old_paths
                if not storage.exists(spark, f"{swap_dir}/retired/{path}")
            ],
            (
                new_path
                if new_path and storage.exists(spark, f"{swap_dir}/new/{new_path}")
                else None
            ),
        )
        for old_paths, new_path in json.loads(
            storage.read_text(spark, f"{swap_dir}/journal")
        )
    ]
