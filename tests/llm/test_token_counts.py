import math

from rowtide.llm import queries
from rowtide.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
    with_suffix_sums,
)
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def assert_length_stats(suffix_sums_df, lengths: list[int]) -> None:
    rows = collect_by_id(suffix_sums_df, "n_tokens")
    assert rows.keys() == set(lengths)
    for limit, row in rows.items():
        assert row.asDict() == {
            "n_tokens": limit,
            "documents": lengths.count(limit),
            "documents_at_least": sum(n >= limit for n in lengths),
            "tokens_at_least": sum(n for n in lengths if n >= limit),
            "truncated_tokens": sum(min(n, limit) for n in lengths),
            "quantile": sum(n <= limit for n in lengths) / len(lengths),
            "next_shorter": max((n for n in lengths if n < limit), default=None),
            "total_documents": len(lengths),
            "total_tokens": sum(lengths),
        }


def test_sample_corpus_length_stats_are_exact(spark, sample_dir, encode):
    lengths = [len(encode(doc["text"])) for doc in read_rows(sample_dir, "documents")]
    assert_length_stats(queries.token_length_sums(spark, sample_dir), lengths)


def test_truncation_totals_and_quantiles_handle_edge_case_rows(
    spark, tokenizer_path, encode
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    lengths = sorted(len(encode(text)) for text in texts)
    suffix_sums_df = with_suffix_sums(
        compute_length_histogram(
            make_documents_df(spark, texts, [None] * 10), tokenizer_path
        )
    )
    assert_length_stats(suffix_sums_df, lengths)

    limits = [*range(40), lengths[-1] - 1, lengths[-1], 10**12]
    assert sorted(
        map(tuple, compute_truncation_totals(suffix_sums_df, limits).collect())
    ) == [
        (
            limit,
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    percentiles = [0, 10, 20, 25, 70, 99, 100]
    assert sorted(
        map(
            tuple,
            compute_length_quantiles(
                suffix_sums_df, [p / 100 for p in percentiles]
            ).collect(),
        )
    ) == [(p / 100, lengths[max(math.ceil(p / 10) - 1, 0)]) for p in percentiles]


def test_empty_input_returns_empty_histogram(spark, tokenizer_path):
    suffix_sums_df = with_suffix_sums(
        compute_length_histogram(make_documents_df(spark, []), tokenizer_path)
    )
    assert (
        suffix_sums_df.isEmpty()
        and compute_truncation_totals(suffix_sums_df, [8]).isEmpty()
    )
