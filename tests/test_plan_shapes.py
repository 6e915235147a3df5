"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from rowtide.operators import entities
from rowtide.operators import envelopes as parsing
from rowtide.operators.changes import change_records, validate_log, get_row_changes
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.keys import with_business_key
from rowtide.plans import audits, consumers, envelopes, publishing, tables
from rowtide.plans.inputs import Inputs
from rowtide.sources.files import estimate_parse_tasks
from rowtide.streaming import feeds
from rowtide.streaming.replicas import BatchReplica
from tests.helpers import physical_plan


@pytest.fixture
def inputs(spark, sample_dir, setting) -> Inputs:
    setting("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(spark, sample_dir)


def count_envelope_parses(plan: str) -> int:
    return plan.count("from_json(StructField(op,StringType")


def test_main_feed_parses_once_without_python_udfs_or_shuffle(inputs):
    messages = feeds.business_messages(
        inputs.table("change_log"),
        inputs.profile("main"),
        inputs.catalog,
        inputs.key_rules,
    )
    plan = physical_plan(messages)
    assert count_envelope_parses(plan) == 1
    assert not re.search("Exchange|Python|Join ", plan)


@pytest.mark.parametrize(
    "job",
    [
        envelopes.capture_filter,
        consumers.stream_table_throughput,
        audits.transaction_gaps,
        audits.approx_lag_quantiles,
        audits.reconcile_deliveries,
        audits.delivery_backlog,
    ],
)
def test_metadata_only_jobs_do_not_parse_row_images(
    spark, awkward_dir, monkeypatch, job
):
    parsed_schemas = []
    parse_fields = parsing.parse_fields
    monkeypatch.setattr(
        parsing,
        "parse_fields",
        lambda *args: parsed_schemas.append(args[1]) or parse_fields(*args),
    )
    assert "StructField(before" not in physical_plan(job(spark, awkward_dir))
    assert parsed_schemas and not any("MAP" in schema for schema in parsed_schemas)


def test_get_latest_rows_scans_and_shuffles_images_once(inputs, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    validated_df = validate_log(parse_envelopes(inputs.table("change_log")), "crm")
    plan = physical_plan(entities.get_latest_rows(validated_df, inputs.key_rules))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)
    plan_above_scan = plan.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_main_feed_does_not_cache_or_reparse_output(spark, awkward_dir, monkeypatch):
    monkeypatch.delattr(feeds, "cached")
    assert "from_json" not in physical_plan(
        publishing.publish_business_feed(spark, awkward_dir)
    )


def test_weekly_loads_read_disjoint_files(spark, awkward_dir, monkeypatch):
    files_per_load = []
    monkeypatch.setattr(
        BatchReplica, "merge", lambda _, df: files_per_load.append(df.inputFiles())
    )
    tables.merge_into_snapshot(spark, awkward_dir)
    files = sum(files_per_load, [])
    assert len(files_per_load) > 1 and len(files) == len(set(files))


def test_filters_on_parsed_fields_do_not_reparse_envelopes(inputs):
    validated_df = validate_log(parse_envelopes(inputs.table("change_log")), "crm")
    assert (
        count_envelope_parses(
            physical_plan(change_records(validated_df).filter("op = 'u' AND pos > 4"))
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(inputs):
    keyed_df = with_business_key(
        parse_envelopes(inputs.table("change_log")), inputs.key_rules
    )
    plan = physical_plan(keyed_df.filter("log_offset > 5").select("msg_key"))
    assert "GreaterThan(log_offset,5)" in plan
    assert "ReadSchema: struct<log_offset:bigint,payload:string>" in plan


def test_deduplication_uses_partial_aggregation_and_prunes_unused_columns(inputs):
    changes = get_row_changes(
        validate_log(parse_envelopes(inputs.table("change_log")), "crm")
    )
    plan = physical_plan(changes.select("row_id", "op"))
    assert re.findall(r"partial_min_by\((\w+)", plan) == ["op"]


def test_typed_scans_prune_unused_nested_fields(inputs):
    plan = physical_plan(
        get_row_changes(inputs.checked("order_changes", "status")).select("image")
    )
    assert "after:struct<id:bigint,status:string>" in plan


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    assert estimate_parse_tasks(spark.range(0, 10, numPartitions=1)) == 4
    assert estimate_parse_tasks(spark.range(0, 10, numPartitions=2)) is None


def test_entity_documents_apply_group_limit_before_shuffle(spark, awkward_dir):
    plan = physical_plan(tables.entity_documents(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_find_orphaned_rows_uses_skew_join(inputs, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    orphans = entities.find_orphaned_rows(inputs.checked_log(), inputs.catalog)
    orphans.collect()
    assert "skew=true" in physical_plan(orphans)
