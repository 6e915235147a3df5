"""Keep a stored table in sync with a streaming aggregation."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtide.storage import cached
from rowtide.streaming.runner import Schedule, run_stream


def run_aggregate(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    progress: str,
    schedule: Schedule,
    output_mode: str = "update",
) -> None:
    """Run a streaming aggregation, passing each micro-batch's updated groups to ``write_batch``.

    Running aggregates are kept in Spark's state store and saved with the checkpoint. Hot keys are
    partially aggregated in each task before the shuffle. There is no watermark, so late records are
    never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation: Spark only commits state when the batch is computed, and
            # ``write_batch`` skips batches that it has already written.
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)

    run_stream(aggregated_df, process_batch, progress, schedule, output_mode)
