"""Exactly-once file commits for streaming micro-batches."""

from pyspark.sql import DataFrame

from rowtide.storage import exists, published


def batch_folder(path: str, batch_id: int) -> str:
    """Return a batch's directory. IDs are zero-padded so that names sort in batch order."""
    return f"{path}/batch_id={batch_id:010d}"


def commit_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    *partition_cols: str,
    compression: str | None = None,
) -> None:
    """Write ``df`` to ``path/batch_id=<n>``, partitioned by ``partition_cols``.

    The commit is atomic and idempotent. Spark retries a failed batch with the same ID; an already
    committed batch is skipped, so its rows never reappear under new file names. Any Parquet reader
    of ``path``, batch or streaming, therefore sees each row exactly once.
    """
    spark = df.sparkSession
    target_dir = batch_folder(path, batch_id)
    if not exists(spark, target_dir):
        with published(spark, target_dir) as staging_dir:
            df.write.partitionBy(*partition_cols).parquet(
                staging_dir, compression=compression
            )
