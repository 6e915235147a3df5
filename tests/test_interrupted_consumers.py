"""Streaming consumers match their batch results regardless of batching, restarts and crashes."""

from dataclasses import replace

import pytest

from rowtide.plans import consumers
from rowtide.plans.sql import load_statements
from rowtide.streaming import aggregates, first_contact, replays, replicas, runner, wide
from tests.helpers import (
    assert_same_rows,
    split_by_offset,
    write_landing_file,
    read_table,
    run_sql,
)

# Each letter in an arrival order lands the next chunk of that table; the job runs after each chunk.
TABLES = {
    "l": "change_log",
    "s": "student_changes",
    "f": "follow_changes",
    "o": "order_changes",
}
CASES = [
    ("stream_first_contact", "sfsf"),
    ("stream_first_contact", "ffss"),
    ("stream_wide_orders", "osos"),
    ("stream_entity_state", "lll"),
    ("stream_entity_sessions", "lll"),
    ("stream_drop_replays", "lll"),
    ("stream_table_throughput", "lll"),
    ("stream_error_alerts", "lll"),
    ("stream_silent_channels", "lll"),
    ("stream_upsert_replica", "fff"),
    ("stream_order_totals", "ooo"),
]


@pytest.fixture(scope="module")
def crashes():
    """Make every stream fail once after processing its second micro-batch, then restart."""
    crashed_checkpoints = set()

    def run_with_crash(stream_df, process_batch, checkpoint_dir, schedule, *args):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and checkpoint_dir not in crashed_checkpoints:
                crashed_checkpoints.add(checkpoint_dir)
                raise RuntimeError("lost power")

        restart_schedule = replace(schedule, restarts=1, restart_delay_seconds=0)
        runner.run_stream(
            stream_df, process_then_crash, checkpoint_dir, restart_schedule, *args
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in (aggregates, first_contact, replays, replicas, wide):
            patch.setattr(module, "run_stream", run_with_crash)
        yield crashed_checkpoints


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory, crashes, start_cases):
    root = tmp_path_factory.mktemp("consumers")

    def run_interrupted(job: str, arrivals: str) -> None:
        data_dir = root / job / arrivals / "data"
        out_dir = root / job / arrivals / "out"
        pending_chunks = {}
        for name in ("key_rules", "student_snapshot"):
            write_landing_file(
                read_table(awkward_dir, name), data_dir / f"{name}.parquet"
            )
        for table_code in set(arrivals):
            table = read_table(awkward_dir, TABLES[table_code])
            write_landing_file(
                table.slice(0, 0), data_dir / f"{TABLES[table_code]}.parquet"
            )
            pending_chunks[table_code] = split_by_offset(
                table, arrivals.count(table_code)
            )
        for table_code in arrivals:
            write_landing_file(
                pending_chunks[table_code].pop(0),
                data_dir / f"{TABLES[table_code]}.parquet",
            )
            result_df = getattr(consumers, job)(spark, str(data_dir), str(out_dir))
        assert {
            str(checkpoint_dir) in crashes
            for checkpoint_dir in out_dir.glob("**/progress")
        } == {True}
        assert_same_rows(result_df, run_sql(awkward_dir, load_statements()[job]))

    return start_cases(run_interrupted)


@pytest.mark.parametrize(("job", "arrivals"), CASES)
def test_result_matches_batch_after_restarts_and_crash(request, runs, job, arrivals):
    runs[request.node.name].result()
