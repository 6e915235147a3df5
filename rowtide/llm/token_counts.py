"""Exact token statistics from a histogram of document lengths.

A single pass tokenizes the texts and counts documents by length. A corpus of ``T`` tokens has at
most about ``sqrt(2 T)`` distinct lengths, and suffix sums over the histogram give totals,
quantiles and truncation statistics without rescanning the texts.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import map_text_chunks, sanitized_text
from rowtide.llm.tokenizing import make_text_encoder
from rowtide.operators.ordering import next_row, with_sliced_windows, sum_preceding
from rowtide.storage import materialize_with_metrics


def compute_length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count ``documents`` by untruncated length ``n_tokens``, without adding special tokens.

    Null and empty texts have length 0, and duplicate rows are counted. Empty input returns no rows.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer)
    lengths = map_text_chunks(
        docs.select(sanitized_text()),
        lambda chunk: {"n_tokens": np.diff(encode(chunk["text"])[1])},
        "n_tokens long",
    )
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to a histogram, treating each length as a context limit.

    ``documents_at_least``, ``tokens_at_least``  totals for documents of at least this length
    ``truncated_tokens``                         tokens remaining after truncating to this length
    ``quantile``                                 fraction of documents of at most this length
    ``next_shorter``                             next smaller length, null for the minimum
    ``total_documents``, ``total_tokens``        totals for the whole corpus
    """
    length = F.col("n_tokens")
    documents = F.col("documents")
    materialized, totals = materialize_with_metrics(
        histogram.select(
            length, documents, F.lit(0).alias("corpus"), (-length).alias("place")
        ),
        total_documents=F.sum(documents),
        total_tokens=F.sum(length * documents),
    )
    cumulative = with_sliced_windows(
        materialized,
        ["corpus"],
        ["place"],
        longer=sum_preceding(documents),
        in_longer=sum_preceding(length * documents),
        shorter=next_row("n_tokens"),
    )
    return cumulative.withColumns(
        {name: F.lit(value).cast("long") for name, value in totals.items()}
    ).selectExpr(
        "n_tokens",
        "documents",
        "longer + documents AS documents_at_least",
        "in_longer + n_tokens * documents AS tokens_at_least",
        "total_tokens - in_longer + n_tokens * longer AS truncated_tokens",
        "(total_documents - longer) / total_documents AS quantile",
        "shorter.n_tokens AS next_shorter",
        "total_documents",
        "total_tokens",
    )


def compute_length_quantiles(sums: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""

    def match_quantile(share: float) -> Column:
        ratio = Fraction(share).limit_denominator(1_000_000)
        target = F.greatest(F.col("total_documents") * ratio.numerator, F.lit(1))
        n_below = F.col("total_documents") - F.col("documents_at_least")
        n_at_most = n_below + F.col("documents")
        in_bin = (n_below * ratio.denominator < target) & (
            target <= n_at_most * ratio.denominator
        )
        return F.when(in_bin, float(share))

    matched_shares = F.array_compact(
        F.array(*map(match_quantile, shares)).cast("array<double>")
    )
    return sums.select(F.explode(matched_shares).alias("share"), "n_tokens")


def compute_truncation_totals(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``cut_documents`` per context ``limit`` >= 0."""

    def matches_limit(limit: Column) -> Column:
        """Match a limit to the smallest length above it, falling back to the maximum length."""
        is_longest = F.col("documents_at_least") == F.col("documents")
        meets_lower_bound = F.coalesce(limit >= F.col("next_shorter"), F.lit(True))
        return meets_lower_bound & ((limit < F.col("n_tokens")) | is_longest)

    limits_array = F.array(*map(F.lit, limits)).cast("array<long>")
    lost_tokens_sql = (
        "if(`limit` < n_tokens, tokens_at_least - `limit` * documents_at_least, 0)"
    )
    return sums.withColumn(
        "limit", F.explode(F.filter(limits_array, matches_limit))
    ).selectExpr(
        "`limit`",
        f"total_tokens - {lost_tokens_sql} AS kept_tokens",
        f"{lost_tokens_sql} AS lost_tokens",
        "if(`limit` < n_tokens, documents_at_least, 0) AS cut_documents",
    )
