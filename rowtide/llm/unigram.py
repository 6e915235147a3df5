"""Word unigram model with add-one smoothing, used as a baseline for stronger language models.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.texts import split_words
from rowtide.llm.unit_tables import (
    BROADCAST_LIMIT,
    DOCUMENT_KEY_COLUMNS,
    UnitSplitter,
    count_units,
    is_frequent,
    lookup_frequent_units,
)
from rowtide.storage import materialize_with_metrics

# Longer words are always joined, which bounds the broadcast in bytes as well as in rows.
_BROADCAST_WORD_BYTES = 32


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


_WORD_SPLITTER = UnitSplitter(_split_lowercase_words, "string")


@dataclass(frozen=True)
class UnigramModel:
    """Word counts (``unit``, ``count``), plus the end-of-text, total and distinct token counts."""

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Count tokens in all rows, including duplicates. Null or empty text counts as an end token."""
    counts, metrics = materialize_with_metrics(
        count_units(docs, _WORD_SPLITTER), total=F.sum("count"), distinct=F.count("*")
    )
    num_docs = docs.count()
    return UnigramModel(
        counts,
        num_docs,
        (metrics["total"] or 0) + num_docs,
        metrics["distinct"] + (num_docs > 0),
    )


def compute_unigram_scores(
    docs: DataFrame, model: UnigramModel, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Sum ``log10((count + 1) / (tokens + distinct + 1))`` over each text's tokens.

    Returns one row per distinct ``doc_id`` and ``text_hash``, with ``n_tokens``, ``n_known``
    (tokens seen in training) and ``score``. An untrained model scores every text as 0.
    """
    log_counts = model.counts.withColumn("value", F.log10(F.col("count") + 1))
    is_short = F.octet_length("unit") <= _BROADCAST_WORD_BYTES
    should_broadcast = is_frequent(model.tokens, broadcast_limit) & is_short
    partial_scores = lookup_frequent_units(
        docs, _WORD_SPLITTER, log_counts.filter(should_broadcast)
    )

    # Put each document's partial sums in a sentinel row. Its key has a space, so no word matches.
    sentinel_key = F.array(F.concat_ws(" ", F.lit(""), *DOCUMENT_KEY_COLUMNS))
    exploded = partial_scores.select(
        "*", F.posexplode(F.concat(sentinel_key, "others")).alias("place", "unit")
    )
    partial_counts = (
        F.when(F.col("place") == 0, F.col(name)).alias(name)
        for name in ("units", "found")
    )
    exploded = exploded.select(
        *DOCUMENT_KEY_COLUMNS,
        "unit",
        *partial_counts,
        F.expr("if(place = 0, value, NULL) AS own"),
    )
    remaining_words = log_counts.filter(~should_broadcast).select("unit", "value")
    totals = (
        exploded.join(remaining_words, "unit", "left")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.expr("max(units) + 1 AS n_tokens"),
            F.expr("max(found) + count(value) DIV count(units) AS known_words"),
            F.expr("max(own) + coalesce(sum(value), 0) / count(units) AS numerators"),
        )
    )
    denominators = F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)
    return totals.select(
        *DOCUMENT_KEY_COLUMNS,
        "n_tokens",
        (F.col("known_words") + int(model.ends > 0)).alias("n_known"),
        (F.col("numerators") + math.log10(model.ends + 1) - denominators).alias(
            "score"
        ),
    )
