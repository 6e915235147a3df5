import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, top_k
from rowtide.llm.top_k import quantize, top_inner_products
from tests.helpers import assert_same_rows, make_df, physical_plan, run_sql
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows: list[tuple]):
    ids, vectors = zip(*rows)
    return with_conflicting_columns(
        make_df(spark, vec_id=ids, vector=pa.array(vectors, pa.list_(pa.int64())))
    )


def brute_force_top_k(
    query_vectors: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors):
        scores = [
            (-math.sumprod(*zip(*zip(query, vector), (0, 0))), item_id)
            for item_id, vector in items
        ]
        top_scores = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_scores, start=1)
        ]
    return results


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)


def test_handles_multiple_blocks_with_skewed_norms_duplicates_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 8)) * rng.lognormal(1, 1, (900, 1))).astype(int)
    vectors[::3], vectors[7], vectors[14] = vectors[1], 0, -vectors[1]
    items = list(enumerate(vectors.tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, items[::7]),
        make_vectors_df(spark, items),
        5,
        block_values=8 * 60,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        items[::7], items, 5
    )


def test_prunes_excess_duplicate_vectors_before_shuffle(spark):
    items = [(n, [3, 4] if n < 90 else [4, 3]) for n in range(92)]
    vectors_df = make_vectors_df(spark, items)
    candidates_df = top_k._limit_duplicate_vectors(
        top_k._filter_valid_vectors(vectors_df), 3
    )
    assert "WindowGroupLimit" in physical_plan(candidates_df)
    assert sorted(row.vec_id for row in candidates_df.collect()) == [0, 1, 2, 3, 90, 91]
    result_df = top_inner_products(vectors_df, vectors_df, 3)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(items, items, 3)


def test_distinguishes_scores_beyond_float32_precision():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-(2**24), 2**24, 1024) + rng.integers(-1, 2, (300, 1024))
    norms = np.linalg.norm(vectors, axis=1)
    table = pa.table(
        {"vec_id": range(300), "vector": vectors.tolist(), "length": norms}
    )
    basis = np.eye(1024)
    items = top_k._ProjectedVectors(
        table.sort_by([("length", "descending")]), basis, 1024
    )
    query_vectors = top_k._ProjectedVectors(table[:20], basis, 1024)
    query_vectors.exact, query_vectors.bounding = (
        -query_vectors.exact,
        -query_vectors.bounding,
    )
    top_matches = top_k._find_top_k(
        query_vectors, np.full(20, -np.inf), items, 1, False
    )
    assert top_matches[2].tolist() == (-vectors[:20] @ vectors.T).max(axis=1).tolist()


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    items = [
        (0, [1, 2]),
        (1, []),
        (2, [3]),
        (3, [-1, -1, 5]),
        (4, [large_value, 1]),
        (5, [large_value, 2]),
    ]
    invalid_items = [
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
        (None, [9, 9]),
        (0, [1, 2]),
        (2, [1]),
    ]
    vectors_df = make_vectors_df(spark, items + invalid_items)
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, 9).collect())
    ) == brute_force_top_k(items, items, 9)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    df = make_df(spark, x=[[0.5, -0.001, math.nan, math.inf, -math.inf, None, 1e30]])
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [32, -1] + [None] * 5


@pytest.mark.parametrize("spread", [0, 1])
def test_bounds_prune_most_exact_score_computations(monkeypatch, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8000, 16)) * np.geomspace(100, 5, 16)
    vectors = (vectors * rng.lognormal(0, spread, (8000, 1))).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    table = pa.table(
        {"vec_id": range(8000), "vector": vectors.tolist(), "length": norms}
    )
    scored_counts = []
    original_exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    basis = np.eye(16)[:, :8]
    items = top_k._ProjectedVectors(
        table.sort_by([("length", "descending")]), basis, 16
    )
    top_matches = top_k._find_top_k(
        top_k._ProjectedVectors(table[:50], basis, 16),
        np.full(50, -np.inf),
        items,
        1,
        False,
    )
    assert top_matches[2].tolist() == (vectors[:50] @ vectors.T).max(axis=1).tolist()
    assert sum(scored_counts) < 0.02 * 50 * 8000
