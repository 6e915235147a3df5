"""Run streaming jobs with checkpointing, triggers and automatic restarts."""

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.storage import read_or_create_text
from rowtide.streaming.ordered import (
    OrderedBatchHandler,
    OrderedBatchDispatcher,
    OrderedStream,
)

logger = logging.getLogger(__name__)

Stream = DataFrame | OrderedStream
# Upstream producer of a job's input. Receives a callback that blocks until the job has caught up.
Leader = Callable[[Callable[[], None]], None]

_FOLLOWER_INTERVAL_SECONDS = 2


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and restart policy for a job that checkpoints after each batch.

    With ``until_caught_up``, the job stops after processing the data available at startup. With a
    ``leader``, it runs until that upstream producer finishes, then processes the remaining input.
    """

    interval_seconds: int = 60
    until_caught_up: bool = False
    restarts: int = 10
    restart_delay_seconds: float = 10
    leader: Leader | None = None

    def following(self, leader: Leader) -> "Schedule":
        interval = (
            0
            if self.until_caught_up
            else min(self.interval_seconds, _FOLLOWER_INTERVAL_SECONDS)
        )
        return replace(self, interval_seconds=interval, leader=leader)


KEEP_RUNNING = Schedule()
CATCH_UP = Schedule(until_caught_up=True, restarts=0)


def run_stream(
    stream: Stream,
    handle_batch: OrderedBatchHandler,
    checkpoint_path: str,
    schedule: Schedule,
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` for each micro-batch until the job is stopped or has caught up.

    The checkpoint is updated after every batch and retained, so the next run resumes from it. A
    batch that was processed but not yet checkpointed is replayed with the same ID and rows.
    """
    if isinstance(stream, OrderedStream):
        dispatcher = OrderedBatchDispatcher(stream, handle_batch, checkpoint_path)
        run_stream(stream.arrivals(), dispatcher.take, checkpoint_path, schedule)
        if stream.complete and schedule.until_caught_up:
            dispatcher.release()
        return

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handle_batch)
    )
    if schedule.until_caught_up and not schedule.leader:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    job = _RestartingQuery(writer, schedule)
    try:
        if schedule.leader:
            schedule.leader(lambda: job.wait(StreamingQuery.processAllAvailable))
            job.wait(StreamingQuery.processAllAvailable)
        else:
            job.wait(StreamingQuery.awaitTermination)
    finally:
        job.query.stop()


class _RestartingQuery:
    def __init__(self, writer: DataStreamWriter, schedule: Schedule):
        self._writer = writer
        self._schedule = schedule
        self._restarts = schedule.restarts
        self.query = writer.start()

    def wait(self, wait_fn: Callable[[StreamingQuery], object]) -> None:
        while True:
            try:
                wait_fn(self.query)
                return
            except StreamingQueryException as exc:
                if not self._restarts:
                    raise
                self._restarts -= 1
                reason = str(exc).partition("\n")[0]
                logger.warning(
                    "restarting (%d more allowed) after: %s", self._restarts, reason
                )
                self.query.stop()
                time.sleep(self._schedule.restart_delay_seconds)
                self.query = self._writer.start()


def get_or_create_job_id(spark: SparkSession, checkpoint_path: str) -> str:
    """Return a job ID with the same lifetime as the checkpoint, and therefore its batch IDs."""
    return read_or_create_text(
        spark, f"{checkpoint_path}/_job", lambda: uuid.uuid4().hex
    )


def claim_outputs(
    spark: SparkSession, checkpoint_path: str, output_paths: Iterable[str]
) -> None:
    """Bind batch output directories to the checkpoint that assigns their batch IDs.

    A new checkpoint restarts batch IDs at 0, so existing output would cause its batches to be
    silently skipped as duplicates. Raises ``ValueError`` if another checkpoint owns an output.
    """
    job_id = get_or_create_job_id(spark, checkpoint_path)
    for output_path in output_paths:
        if read_or_create_text(spark, f"{output_path}/_job", lambda: job_id) != job_id:
            raise ValueError(
                f"{output_path} was written by a job with other progress than {checkpoint_path}"
            )
