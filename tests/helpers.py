"""Helpers for building test inputs and comparing results."""

import itertools
import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rowtide import storage
from tests import brute_force
from tests.awkward_data import LOG, START


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_rows(data_dir: str, name: str) -> list[dict]:
    return read_table(data_dir, name).to_pylist()


def make_df(spark: SparkSession, **columns: list | pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_change_log(
    spark: SparkSession, payloads: list[str | None], step=timedelta(0)
) -> DataFrame:
    """Build a change log from payloads, with offsets from 0 and capture times ``step`` apart."""
    rows = [
        (n, START + n * step, "channel", None, payload)
        for n, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, LOG)))


def change(
    table: str, op: str, pos: int, before: dict | None, after: dict | None
) -> str:
    """Build a change event payload in the connector's default envelope format."""
    source = {
        "db": "crm",
        "table": table,
        "file": "bin.000001",
        "pos": pos,
        "row": 0,
        "ts_ms": 1,
    }
    envelope = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": 2,
    }
    return json.dumps(envelope, separators=(",", ":"))


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, ordered by ``log_offset``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.log_offset)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(name: str, value):
    if name in ("image", "document"):
        return brute_force.literal(brute_force.parse(value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 12) if isinstance(value, float) else value


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. JSON images and documents are parsed."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(
            tuple(_normalize_value(*cell) for cell in row.items())
            for row in table.to_pylist()
        )
        for table in (actual_table, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_landing_file(table: pa.Table, landing_dir: Path, days_back: int = 0) -> None:
    """Write a file to a landing directory, by default with a later mtime than existing files."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    temp_path = landing_dir / "_arriving"
    pq.write_table(table, temp_path)
    os.utime(temp_path, ((START - timedelta(days_back)).timestamp() + file_index,) * 2)
    temp_path.rename(landing_dir / f"part-{file_index:05d}.parquet")


def split_by_offset(table: pa.Table, num_chunks: int) -> list[pa.Table]:
    """Split a table into consecutive ``log_offset`` ranges."""
    sorted_table = table.sort_by("log_offset")
    chunk_size = -(-table.num_rows // num_chunks)
    return [sorted_table.slice(i * chunk_size, chunk_size) for i in range(num_chunks)]


@contextmanager
def failing_move(after: int):
    """Inject a storage failure once ``after`` moves have run, and expect the block to raise it."""
    original_move = storage.move
    call_counter = itertools.count()

    def move_or_fail(*args):
        if next(call_counter) == after:
            raise OSError("lost the storage")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="lost the storage"
    ):
        patch.setattr(storage, "move", move_or_fail)
        yield
