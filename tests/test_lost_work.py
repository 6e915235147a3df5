"""Check that results stay correct after task failures and executor loss."""

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from rowtide import storage
from rowtide.plans import tables
from rowtide.plans.sql import load_statements
from rowtide.sinks.batches import batch_folder, commit_batch
from tests.helpers import assert_same_rows, run_sql


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )


def test_iterative_job_recovers_from_executor_loss_between_iterations(
    spark, awkward_dir, monkeypatch
):
    save, save_calls = storage.save, []

    def save_then_lose_executors(*args):
        saved_df = save(*args)
        simulate_executor_loss(spark)
        save_calls.append(args)
        return saved_df

    monkeypatch.setattr(storage, "save", save_then_lose_executors)
    roots_df = tables.root_entities(spark, awkward_dir)
    assert len(save_calls) > 1
    assert_same_rows(roots_df, run_sql(awkward_dir, load_statements()["root_entities"]))


def test_failed_task_attempt_commits_no_partial_output(spark, tmp_path):
    def fail_on_first_attempt(row_id):
        attempt = TaskContext.get().attemptNumber()
        if row_id == 25_000 and attempt == 0:
            raise OSError("lost a machine")
        return attempt

    attempt = F.udf(fail_on_first_attempt, "int")("id").alias("attempt")
    commit_batch(
        spark.range(0, 30_000, numPartitions=2).select("id", attempt), str(tmp_path), 0
    )
    committed = pq.read_table(batch_folder(str(tmp_path), 0))
    assert sorted(committed["id"].to_pylist()) == list(range(30_000))
    assert set(committed["attempt"].to_pylist()) == {0, 1}
