"""Test model quality on held-out data and check for leakage from after the training cutoff."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from rowtide.operators.damage import summarize_corrupt_payloads
from rowtide.operators.envelopes import parse_envelopes
from rowtide.plans import audits, learning
from rowtide.plans.sql import prepend_shared_terms
from tests.brute_force import parse, text
from tests.helpers import (
    assert_same_rows,
    change,
    column,
    write_landing_file,
    make_change_log,
    read_rows,
    read_table,
    run_sql,
)

LAST_WEEK = datetime(2025, 3, 24, tzinfo=UTC)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def read_quality_report(out_dir: Path) -> dict:
    return json.loads((out_dir / "quality.json").read_text())


def test_forecast_outperforms_mean_baseline(spark, large_dir, tmp_path):
    forecast = (
        learning.forecast_volume(spark, large_dir, str(tmp_path)).toArrow().to_pylist()
    )
    log = [
        row for row in read_rows(large_dir, "change_log") if row["channel"] is not None
    ]
    train_counts = Counter(
        row["channel"] for row in log if row["captured_at"] < LAST_WEEK
    )
    hourly_counts = Counter(
        (row["channel"], row["captured_at"].replace(minute=0, second=0, microsecond=0))
        for row in log
    )
    assert Counter(row["channel"] for row in forecast) == dict.fromkeys(
        train_counts, 168
    )
    actual = np.array(
        [hourly_counts[row["channel"], row["hour_start"]] for row in forecast]
    )
    predicted = np.array([row["forecast"] for row in forecast])
    baseline = np.array([train_counts[row["channel"]] / 504 for row in forecast])
    error = ((predicted - actual) ** 2).sum()
    baseline_error = ((baseline - actual) ** 2).sum()
    assert predicted.min() >= 0
    assert error < 0.7 * baseline_error
    assert read_quality_report(tmp_path) == pytest.approx(
        {
            "records": actual.sum(),
            "squared_error": error,
            "baseline_squared_error": baseline_error,
        }
    )


def test_forecast_ignores_records_after_cutoff(spark, awkward_dir, tmp_path):
    log = read_table(awkward_dir, "change_log")
    write_landing_file(
        log.filter(pc.field("captured_at") < LAST_WEEK), tmp_path / "change_log.parquet"
    )
    train_only_forecast = learning.forecast_volume(spark, str(tmp_path)).toArrow()
    assert np.isfinite(train_only_forecast["forecast"].to_numpy()).all()
    assert_same_rows(learning.forecast_volume(spark, awkward_dir), train_only_forecast)


def test_baseline_includes_days_without_records(spark, tmp_path):
    make_change_log(spark, ["{}"] * 252).write.parquet(f"{tmp_path}/change_log.parquet")
    learning.forecast_volume(spark, str(tmp_path), str(tmp_path))
    assert (
        read_quality_report(tmp_path)["baseline_squared_error"]
        == 168 * (252 / 504) ** 2
    )


def test_predicts_table_name_from_row_image(spark, sample_dir, tmp_path):
    rows = learning.recover_missing_table(spark, sample_dir, str(tmp_path)).collect()
    labels = {
        row["log_offset"]: text(parse(row["payload"]), "source", "table")
        for row in read_rows(sample_dir, "change_log")
    }
    is_correct = [
        row.predicted_table == labels[row.log_offset]
        for row in rows
        if row.role == "test"
    ]
    assert np.mean(is_correct) >= 0.95
    assert read_quality_report(tmp_path) == pytest.approx(
        {"records": len(is_correct), "accuracy": np.mean(is_correct)}
    )
    assert {labels[row.log_offset] for row in rows if row.role == "repair"} == {
        None,
        "",
    }
    assert all(0 <= row.confidence <= 1 for row in rows)

    saved_model_rows = learning.repair_missing_keys(
        spark, sample_dir, f"{tmp_path}/model"
    ).collect()
    assert {(row.log_offset, row.predicted_table) for row in saved_model_rows} == {
        (row.log_offset, row.predicted_table) for row in rows if row.role == "repair"
    }


def test_repairs_keys_for_records_missing_table_name(spark, sample_dir, tmp_path):
    query = prepend_shared_terms(
        """SELECT log_offset, msg_key FROM keyed
           WHERE key_kind = 'rule' AND row_id IS NOT NULL AND captured_day >= '2025-03-24'"""
    )
    expected_keys = dict(map(dict.values, run_sql(sample_dir, query).to_pylist()))
    log = read_table(sample_dir, "change_log")
    masked_rows = [
        (
            row | {"payload": row["payload"].replace('"table"', '"erased"')}
            if row["log_offset"] in expected_keys
            else row
        )
        for row in log.to_pylist()
    ]
    write_landing_file(
        log.from_pylist(masked_rows, log.schema), tmp_path / "change_log.parquet"
    )
    write_landing_file(
        read_table(sample_dir, "key_rules"), tmp_path / "key_rules.parquet"
    )
    repaired_df = learning.repair_missing_keys(spark, str(tmp_path))
    repaired_keys = dict(repaired_df.select("log_offset", "repaired_key").collect())
    assert (
        np.mean([repaired_keys[offset] == key for offset, key in expected_keys.items()])
        >= 0.99
    )


def test_repairs_key_for_table_without_rule_and_skips_unknown_schema(
    spark, sample_dir, tmp_path
):
    images = {
        "audit_log": {"id": 3, "action": "x"},
        "crm_student": {"id": 4, "stage": "lead"},
    }
    payloads = [
        change("", "c", 1, None, image)
        for image in (*images.values(), {"id": 5, "z": 1})
    ]
    payloads += [
        change(table, "c", 1, None, image) for table, image in images.items()
    ] * 5
    make_change_log(spark, payloads).write.parquet(f"{tmp_path}/change_log.parquet")
    write_landing_file(
        read_table(sample_dir, "key_rules"), tmp_path / "key_rules.parquet"
    )
    repaired_df = learning.repair_missing_keys(spark, str(tmp_path))
    assert column(repaired_df, "repaired_key") == ["audit_log_3", "student_4", None]


def test_converted_leads_score_higher_than_unconverted(spark, large_dir, tmp_path):
    scores_df = learning.score_new_leads(spark, large_dir, str(tmp_path))
    query = prepend_shared_terms(
        """SELECT id, commit_ms, commit_ms < epoch_ms(TIMESTAMP '2025-03-24') AS settled, EXISTS (
               FROM student_rows AS later
               WHERE later.id = lead.id AND later.image.stage = 'enrolled'
                   AND later.commit_ms - lead.commit_ms BETWEEN 0 AND 7 * 86400000) AS won
           FROM (FROM student_rows WHERE op = 'c' AND commit_ms IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1) AS lead
           WHERE commit_ms >= epoch_ms(TIMESTAMP '2025-03-17')"""
    )
    leads = run_sql(large_dir, query).to_pylist()
    score_by_lead = {
        (row.student_id, row.created_ms): row.score for row in scores_df.collect()
    }
    assert score_by_lead.keys() == {(lead["id"], lead["commit_ms"]) for lead in leads}
    labeled_leads = [lead for lead in leads if lead["settled"]]
    positive_scores, negative_scores = (
        [
            score_by_lead[lead["id"], lead["commit_ms"]]
            for lead in labeled_leads
            if lead["won"] == label
        ]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.7
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert_same_rows(learning.score_new_leads(spark, large_dir), scores_df.toArrow())


def test_models_handle_edge_case_records(spark, awkward_dir):
    scores = [
        row.score for row in learning.score_new_leads(spark, awkward_dir).collect()
    ]
    predictions = learning.recover_missing_table(spark, awkward_dir).collect()
    confidences = [row.confidence for row in predictions]
    assert scores
    assert confidences
    assert all(0 <= value <= 1 for value in scores + confidences)


def test_corrupt_payloads_are_grouped_by_cause(spark):
    # The corrupt payloads are synthetic test data.
    valid_payloads = [
        change("a", "c", n, None, {"id": n, "note": "} {"}) for n in range(40)
    ]
    corrupt_payloads = {
        ("cut_short", "*"): [
            payload[: 3 * n + 1] for n, payload in enumerate(valid_payloads)
        ],
        ("start_missing", "*"): [
            payload[n + 1 :] for n, payload in enumerate(valid_payloads[:20])
        ],
        ("invalid_json", "*"): [
            payload.replace(",", ",,") for payload in valid_payloads
        ],
        ("encoded_twice", "*"): [json.dumps(payload) for payload in valid_payloads],
        ("wrong_encoding", "*"): ["\0".join(payload) for payload in valid_payloads],
        ("text_before_json", "WARN retry #"): [
            f"WARN retry {n} {p}" for n, p in enumerate(valid_payloads)
        ],
        ("foreign_text", "* link reset #"): [
            f"{'x' * n} link reset {n}" for n in range(1, 30)
        ],
        ("foreign_text", "timeout after #ms"): [
            f"timeout after {n}ms" for n in range(30)
        ],
        ("foreign_text", "*"): ["stray", "one link only"],
        ("json_scalar", "*"): ["413", '"text"', "true"],
        ("json_array", "*"): ["[1,2]"],
        ("tombstone_as_text", "*"): ["null"],
        ("empty", "*"): ["", " "],
    }
    payloads = [
        *valid_payloads,
        None,
        *(payload for group in corrupt_payloads.values() for payload in group),
    ]
    groups = summarize_corrupt_payloads(
        parse_envelopes(make_change_log(spark, payloads))
    ).collect()
    assert {(row.cause, row.pattern): (row.records, row.example) for row in groups} == {
        group_key: (len(group), group[0])
        for group_key, group in corrupt_payloads.items()
    }


def test_long_messages_differing_by_one_frequent_token_are_grouped_separately(spark):
    # The error messages are synthetic test data.
    prefix = " ".join(first + second for first in "abcdefghij" for second in "klmnopqr")
    payloads = [f"{prefix} refused", f"{prefix} expired"] * 20
    groups = summarize_corrupt_payloads(
        parse_envelopes(make_change_log(spark, payloads))
    ).collect()
    assert {row.pattern: row.records for row in groups} == dict.fromkeys(payloads, 20)


def test_all_corrupt_payloads_fall_into_few_groups(spark, data_dir):
    payloads = [row["payload"] for row in read_rows(data_dir, "change_log")]
    groups = audits.group_unreadable_payloads(spark, data_dir).collect()
    assert len(groups) <= 12
    assert sum(row.records for row in groups) == sum(
        payload is not None and parse(payload) is None for payload in payloads
    )
