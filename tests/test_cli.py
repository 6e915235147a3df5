import json

import pyarrow.parquet as pq
import pytest

from rowtide import cli
from rowtide.plans.sql import load_statements
from rowtide.sinks.archive import DailyArchive, summarize_archive
from rowtide.sinks.tables import SnapshotTable
from tests.helpers import (
    assert_same_rows,
    split_by_offset,
    write_landing_file,
    read_table,
    run_sql,
)

FEED_OPTIONS = {
    "--rules": "r",
    "--profile": "main",
    "--log": "l",
    "--out": "o",
    "--progress": "p",
}


def build_argv(command: str, settings: dict) -> list[str]:
    return [command, *(str(arg) for setting in settings.items() for arg in setting)]


@pytest.fixture
def feed(awkward_dir, tmp_path) -> dict:
    return FEED_OPTIONS | {
        "--rules": awkward_dir,
        "--log": f"{awkward_dir}/change_log.parquet",
        "--out": tmp_path / "feed",
        "--progress": tmp_path / "progress",
    }


@pytest.mark.parametrize("option", FEED_OPTIONS)
def test_rejects_missing_and_blank_settings(option, capsys):
    without_option = {
        name: value for name, value in FEED_OPTIONS.items() if name != option
    }
    for settings in (without_option, FEED_OPTIONS | {option: " "}):
        with pytest.raises(SystemExit):
            cli.parse_settings(build_argv("publish-business", settings))
        assert option in capsys.readouterr().err.splitlines()[-1]


def test_kafka_output_requires_partition_count():
    with pytest.raises(SystemExit):
        cli.parse_settings(
            build_argv(
                "publish-raw", FEED_OPTIONS | {"--out": "kafka://broker.invalid"}
            )
        )


def test_loads_settings_from_file_with_defaults(tmp_path):
    lines = ["# staging", *(f"{name} {value}" for name, value in FEED_OPTIONS.items())]
    (tmp_path / "staging.args").write_text("\n".join(lines))
    settings = cli.parse_settings(
        ["publish-business", f"@{tmp_path}/staging.args", "--out", "x"]
    )
    assert (settings.profile, settings.out) == ("main", "x")
    assert (settings.interval, settings.restarts, settings.restart_delay) == (
        60,
        10,
        10,
    )


def test_rejects_unknown_profile(spark, feed):
    with pytest.raises(ValueError, match="unknown profile 'nightly'"):
        cli.main(build_argv("publish-raw", feed | {"--profile": "nightly"}))


def test_publish_raw(spark, awkward_dir, feed):
    cli.main([*build_argv("publish-raw", feed | {"--profile": "legacy"}), "--catch-up"])
    expected = run_sql(awkward_dir, load_statements()["publish_raw_feed"])
    assert_same_rows(
        spark.read.parquet(str(feed["--out"])).select(expected.column_names), expected
    )


def test_publish_and_compact_preserve_offset_order_with_reversed_mtimes(
    spark, awkward_dir, feed, tmp_path, capsys
):
    for index, part in enumerate(
        split_by_offset(read_table(awkward_dir, "change_log"), 3)
    ):
        write_landing_file(part, tmp_path / "landing", days_back=10 * index)
    settings = feed | {
        "--log": tmp_path / "landing",
        "--batch-bytes": 1,
        "--partitions": 1,
    }
    cli.main([*build_argv("publish-raw", settings), "--catch-up"])
    cli.main(["consolidate", "--out", str(feed["--out"])])
    stats = json.loads(capsys.readouterr().out)
    assert (stats["files_before"], stats["files_after"]) == (3, 1)
    stored_offsets = pq.read_table(feed["--out"])["log_offset"].to_pylist()
    assert stored_offsets == sorted(
        run_sql(awkward_dir, load_statements()["capture_filter"])[0].to_pylist()
    )


def test_publish_business_from_end_with_debug_output(
    spark, awkward_dir, feed, tmp_path
):
    settings = feed | {"--log": tmp_path / "landing", "--debug-out": tmp_path / "debug"}
    for part in split_by_offset(read_table(awkward_dir, "change_log"), 2):
        write_landing_file(part, tmp_path / "landing")
        cli.main(
            [*build_argv("publish-business", settings), "--catch-up", "--from-end"]
        )
    captured_offsets = run_sql(awkward_dir, load_statements()["capture_filter"])[
        "log_offset"
    ].to_pylist()
    expected = sorted(set(captured_offsets) & set(part["log_offset"].to_pylist()))
    for output in ("feed", "debug"):
        rows = spark.read.parquet(f"{tmp_path}/{output}").collect()
        assert sorted(row.log_offset for row in rows) == expected


def test_publish_typed(spark, awkward_dir, feed):
    del feed["--log"]
    feed_args = ["--feed", "orders", f"{awkward_dir}/order_changes.parquet"]
    decimal_args = [
        "--bytes-decimal",
        "credit_bytes",
        "2",
        "--text-decimal",
        "rebate_text",
    ]
    cli.main(
        [*build_argv("publish-typed", feed), *feed_args, *decimal_args, "--catch-up"]
    )
    rows = spark.read.parquet(str(feed["--out"])).collect()
    assert {row.feed for row in rows} == {"orders"}
    for json_field in ('"credit_bytes":"-0.01"', '"rebate_text":"1500"'):
        assert any(json_field in row.value for row in rows)


def test_backfill(spark, awkward_dir, feed):
    del feed["--progress"]
    cli.main(
        build_argv(
            "backfill", feed | {"--first-day": "2025-03-08", "--last-day": "2025-03-09"}
        )
    )
    base_query = load_statements()["backfill_daily_archive"]
    expected = run_sql(
        awkward_dir, f"{base_query} WHERE day BETWEEN '2025-03-08' AND '2025-03-09'"
    )
    assert_same_rows(
        summarize_archive(DailyArchive(str(feed["--out"])).read(spark)), expected
    )


@pytest.mark.parametrize("job", ["hot_keys", "stream_table_throughput"])
def test_rerunning_job_writes_new_result_version(spark, awkward_dir, tmp_path, job):
    results = SnapshotTable(f"{tmp_path}/result")
    for version in range(2):
        cli.main(["run", job, "--data", awkward_dir, "--out", str(tmp_path)])
        assert results.latest_version(spark) == version
        assert_same_rows(
            results.read(spark), run_sql(awkward_dir, load_statements()[job])
        )
