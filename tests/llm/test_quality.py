import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import queries
from rowtide.llm.additive_model import BoostingParams, fit
from rowtide.llm.quality import (
    filter_by_quality,
    train_quality_model,
    with_quality_score,
)
from rowtide.llm.quality_features import FEATURES, extract_features
from tests.helpers import physical_plan, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_are_independent_of_batching():
    texts = [
        "",
        "A a a b.\nA a a b.",
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 300),
    ]
    batch_features = extract_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_features(pa.array([text])) for text in texts]),
    )
    assert not batch_features[0].any()
    features = dict(zip(FEATURES, batch_features[1]))
    assert (features["words"], features["top_word"], features["repeated_words"]) == (
        8,
        6 / 8,
        6 / 8,
    )
    assert (features["repeated_lines"], features["finished_lines"]) == (0.5, 1)


def test_only_pairwise_terms_can_learn_an_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model) -> float:
        return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    pairwise_model = fit(features[:3000], labels[:3000], BoostingParams(pairs=1))
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.93
    assert accuracy(fit(features[:3000], labels[:3000], BoostingParams(pairs=0))) < 0.6


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in physical_plan(scored_df)
    scores = collect_by_id(scored_df)
    assert scores.keys() == {
        row["doc_id"] for row in read_rows(sample_dir, "documents")
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        is_correct = [
            scores[row["doc_id"]].predicted == label
            for row in read_rows(sample_dir, "labels")
            if row["quality"] == label and scores[row["doc_id"]].held_out
        ]
        assert np.mean(is_correct) >= 0.9


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately corrupted text: uppercase, with repeated exclamation marks."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(n, 60) if n % 2 else generate_low_quality_text(n)
        for n in range(80)
    ]
    edge_case_labels = [(0, 1), (1, 1), (2, None), (3, 7), (None, 0), (999, 1)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(80)] + edge_case_labels, LABELS_SCHEMA
    )
    return make_documents_df(spark, texts), labels_df


def test_scores_edge_case_rows_and_preserves_columns(spark, labelled):
    model = train_quality_model(*labelled)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 400_000),
        generate_low_quality_text(102),
        generate_text(101, 60),
        generate_text(101, 60),
    ]
    docs_df = make_documents_df(spark, texts, [*range(len(texts) - 2), None, None])
    scores = {
        row.doc_id: row.score for row in with_quality_score(docs_df, model).collect()
    }
    assert scores[0] == scores[1] and scores[7] == scores[8]
    assert scores[9] > 0.8 > 0.2 > scores[10]
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert (
        filtered_df.filter("doc_id IS NULL").count() == 2
        and filtered_df.filter("doc_id = 10").isEmpty()
    )
    assert with_quality_score(docs_df.limit(0), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    baseline_model = train_quality_model(docs_df, labels_df, max_examples=20)
    coalesced_model = train_quality_model(
        docs_df.union(docs_df).coalesce(1), labels_df, max_examples=20
    )
    assert (
        0
        < max(term.table.size for term in baseline_model.terms if term.table.ndim == 1)
        <= 20
    )
    for expected, actual in zip(
        baseline_model.terms, coalesced_model.terms, strict=True
    ):
        assert np.array_equal(expected.table, actual.table)


def test_scores_default_to_one_half_without_training_data(labelled):
    docs_df, labels_df = labelled
    model = train_quality_model(docs_df.limit(0), labels_df)
    assert {row.score for row in with_quality_score(docs_df, model).collect()} == {0.5}
