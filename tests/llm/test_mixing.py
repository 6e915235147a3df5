from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.flow import compute_capped_targets, solve_min_cost_flow
from rowtide.llm.mixing import apply_mix, plan_mix, with_mix, word_count
from tests.helpers import physical_plan, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
)


def expected_capped_targets(weights: dict, sizes: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - 3 * sum(sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in weights.keys() - capped)
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_capped_targets_redistribute_all_excess():
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    sizes = {"a": 10, "b": 70, "c": 920, None: 0}
    limits = {source: 3 * size for source, size in sizes.items()}
    assert compute_capped_targets(
        weights, limits, Fraction(1000)
    ) == expected_capped_targets(weights, sizes)


@settings(max_examples=60, deadline=None)
@given(st.tuples(*[st.integers(0, 9)] * 3))
def test_solver_finds_min_cost_max_flow(demands):
    patterns = [("a",), ("a", "b"), ("b", "c")]
    quotas = dict(zip("abc", demands))
    flow = solve_min_cost_flow(dict.fromkeys(patterns, 8), quotas, max_repeats=1)

    def objective(pattern_flows: tuple) -> tuple:
        return -sum(pattern_flows), sum(amount**2 for amount in pattern_flows)

    feasible = (
        (a1, a2 + b2, b3 + c3)
        for a1, a2 in product(range(demands[0] + 1), repeat=2)
        if a1 + a2 <= demands[0]
        for b2, b3, c3 in product(
            range(demands[1] + 1), range(demands[1] + 1), range(demands[2] + 1)
        )
        if b2 + b3 <= demands[1]
    )
    optimum = min(
        objective(pattern_flows)
        for pattern_flows in feasible
        if max(pattern_flows) <= 8
    )
    assert objective([flow[pattern].total() for pattern in patterns]) == optimum
    assert sum(flow.values(), Counter()) <= Counter(quotas)
    assert all(set(allocation) <= set(pattern) for pattern, allocation in flow.items())


def test_sample_corpus_mix_meets_source_targets(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    mixed = collect_by_id(queries.source_mix(spark, sample_dir))
    for doc in docs:
        size = len(split_words(doc["text"]))
        row = mixed[doc["doc_id"]]
        assert row.size == size and row.taken in (0, size, 2 * size, 3 * size)
        sizes[doc["source"]] += size
        sampled_sizes[doc["source"]] += row.taken
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], size)
    targets = expected_capped_targets(dict(zip(sorted(sizes), cycle([5, 2, 1]))), sizes)
    for row in mixed.values():
        assert (row.source_size, row.target) == (sizes[row.source], targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1
        )
    assert (
        sum(abs(sampled_sizes[source] - targets[source]) for source in sizes)
        < 0.01 * sizes.total()
    )


def test_overlapping_sources_split_documents_before_oversampling(spark):
    memberships = [["a"]] * 100 + [["b", "a", "a"]] * 200 + [["b"]] * 100
    docs_df = make_documents_df(
        spark, ["five words in each one"] * 400, tags=memberships
    )
    tags = F.col("tags")
    size = word_count(F.col("text"))

    def assign_sources(df, **options) -> dict:
        plan = plan_mix(df, tags, size, {"a": 2, "b": 1}, **options)
        return {row.doc_id: row.taken_for for row in with_mix(df, tags, plan).collect()}

    assignments = assign_sources(docs_df, share=0.75)
    assert Counter(sum(assignments.values(), [])) == {"a": 200, "b": 100}
    assert all(
        len(assignments[n]) <= 1 and set(assignments[n]) <= set(memberships[n])
        for n in range(400)
    )
    assert (
        assignments
        == assign_sources(docs_df.coalesce(1), share=0.75)
        != assign_sources(docs_df, share=0.75, seed=1)
    )
    # Each target needs three copies of the shared documents, but the cap of three applies across sources.
    assert {len(sources) for sources in assign_sources(docs_df, share=9).values()} == {
        3
    }


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "x y",
        "x y",
        "no source",
        "no id",
    ]
    tags = [[None]] * 9 + [["long"], ["twice"], ["twice"], None, [None]]
    ids = [*range(11), 10, 12, None]
    docs_df = make_documents_df(
        spark, texts, ids, tags=pa.array(tags, pa.list_(pa.string()))
    )
    weights = {None: 1, "long": 1, "twice": 1}
    plan = plan_mix(docs_df, F.col("tags"), word_count(F.col("text")), weights)
    mixed_df = apply_mix(docs_df, F.col("tags"), plan)
    assert mixed_df.columns == docs_df.columns
    expected = dict.fromkeys([*range(9), None], 3) | {9: 1, 10: 6}
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert "hashpartitioning" not in physical_plan(mixed_df)


def test_plan_mix_handles_empty_input_and_rejects_too_many_patterns(spark):
    docs_df = make_documents_df(spark, ["a", "b", "c"])
    plan = plan_mix(docs_df.limit(0), F.array("text"), F.lit(1), {})
    assert (
        plan.sources.isEmpty() and apply_mix(docs_df, F.array("text"), plan).isEmpty()
    )
    with pytest.raises(ValueError, match="membership patterns"):
        plan_mix(docs_df, F.array("text"), F.lit(1), {}, max_patterns=2)
