"""Helpers for running vectorised Python code in Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.texts import chunks
from rowtide.storage import scratch_folder, write_bytes

Batches = Iterable[pa.RecordBatch]

_shipped_sessions = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make rowtide importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # A package imported from an archive has already been shipped with the application.
        if sc in _shipped_sessions or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark, 'code')}/{package_dir.name}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_sessions.add(sc)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(func(batches)), schema)


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield all results, then release unused Arrow memory, since Spark keeps idle workers alive."""
    yield from results
    pa.default_memory_pool().release_unused()


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with a bounded amount of ``text``."""
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            yield batch[row_slice]


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and build a DataFrame from the columns it returns."""
    return map_batches(
        df,
        lambda batches: (pa.record_batch(func(c)) for c in iter_text_chunks(batches)),
        schema,
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterable], return_type: str
) -> Column:
    """Apply ``func`` to text chunks as an Arrow UDF, giving one ``return_type`` value per text."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[row_slice])) for row_slice in chunks(texts)]
        )

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(process_batch, batches))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return text_udf.asNondeterministic()(sanitized_text())
