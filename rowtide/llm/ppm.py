"""Score texts using prediction by partial matching (PPM) with a pretrained byte-context trie.

Each text is normalized (A-Z lowercased, words separated by single spaces), encoded as UTF-8 and
terminated with an end symbol. Each symbol is coded in the longest context in which it was observed.
A context with ``n`` symbols, ``d`` of them distinct, escapes to the next shorter context with
weight ``d`` against ``n`` (method C of Moffat, "Implementing the PPM data compression scheme",
1990). Symbols that the longer context would have predicted are excluded from the shorter one. The
empty context backs off to a uniform distribution.

The trie is stored as a table because it grows with the corpus. In a static trie, the symbols
excluded after an escape depend only on the context that escaped. A symbol's log probability is
therefore a sum of one weight per trie node that matches its history:

* each observed context adds its escape cost, minus the savings from exclusion in the next context;
* each observed context that was followed by the symbol adds the gain from coding it there instead.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.texts import to_list_array, ranges, normalize_texts, texts_to_bytes
from rowtide.llm.unit_tables import (
    BROADCAST_LIMIT,
    DOCUMENT_KEY_COLUMNS,
    UnitSplitter,
    count_units,
    is_frequent,
    lookup_frequent_units,
)
from rowtide.storage import materialize, materialize_with_metrics

# Sentinels for start-of-text padding and end of text. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie with one row per ``edge`` (a context followed by a symbol).

    An edge is packed into an integer as a leading 1, the context bytes and the symbol byte, so
    shifting it right by one byte gives its context. ``symbols`` is the number of training symbols.
    """

    trie: DataFrame
    order: int
    symbols: int


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting each symbol in all its contexts of up to ``order`` bytes."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    count = F.col("count")
    context_window = Window.partitionBy(F.shiftright("edge", 8))
    edges, metrics = materialize_with_metrics(
        count_units(docs, _longest_edge_splitter(order))
        .select(F.explode(_suffixes(F.col("unit"), order)).alias("edge"), count)
        .groupBy("edge")
        .agg(F.sum(count).alias("count"))
        .withColumn("total", F.sum(count + 1).over(context_window)),
        symbols=F.sum(F.when(_has_order(0), count)),
    )
    backoff_edges = edges.selectExpr(
        "edge AS suffix", "count AS count_below", "total AS total_below"
    )
    edges_with_backoff = (
        edges.withColumn("suffix", _backoff_edge(order))
        .join(backoff_edges, "suffix", "left")
        .fillna({"count_below": 1, "total_below": ALPHABET_SIZE})
    )
    distinct_count = F.count("*").over(context_window)
    remaining_total = F.col("total_below") - F.sum("count_below").over(context_window)
    escape = F.log10(
        distinct_count / F.col("total") * F.col("total_below") / remaining_total
    )
    trie = edges_with_backoff.select(
        "edge",
        count,
        F.log10(count / F.col("total")).alias("log_probability"),
        F.log10(count / F.col("count_below") * remaining_total / distinct_count).alias(
            "gain"
        ),
        F.when(F.col("edge") == F.min("edge").over(context_window), escape).alias(
            "escape"
        ),
    )
    return PpmModel(materialize(trie), order, metrics["symbols"] or 0)


def compute_ppm_scores(
    docs: DataFrame, model: PpmModel, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Compute the log10 probability and code length of each full text under the model.

    Returns one row per distinct ``doc_id`` and ``text_hash``, including null ids, with
    ``n_symbols``, ``score`` and ``bits_per_symbol``. A null or empty text is scored as just the end
    symbol. An untrained model costs 8 bits per symbol, and empty input returns no rows.
    """
    frequent_edges = model.trie.filter(
        _has_order(model.order) & is_frequent(model.symbols, broadcast_limit)
    ).selectExpr("edge AS unit", "log_probability AS value")
    partial_scores = materialize(
        lookup_frequent_units(docs, _longest_edge_splitter(model.order), frequent_edges)
    )
    rare_edges = partial_scores.select(
        *DOCUMENT_KEY_COLUMNS, F.explode("others").alias("unit")
    )
    log_probs = materialize(
        _compute_edge_log_probs(rare_edges.select("unit").distinct(), model)
    )
    totals = (
        partial_scores.select(*DOCUMENT_KEY_COLUMNS, "units", "value")
        .unionByName(
            rare_edges.join(log_probs, "unit").drop("unit"), allowMissingColumns=True
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.max("units").alias("n_symbols"),
            F.expr("sum(value) / count(units) AS score"),
        )
    )
    bits = -F.col("score") * math.log2(10)
    return totals.withColumn("bits_per_symbol", bits / F.col("n_symbols"))


def _compute_edge_log_probs(units: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the log10 probability of each highest-order edge, including unseen edges.

    Context nodes use negated keys to distinguish them from edge nodes.
    """
    weights = model.trie.selectExpr(
        "stack(2, edge, gain, -shiftright(edge, 8), escape) AS (node, weight)"
    ).filter("weight IS NOT NULL")
    edges = units.withColumn("edge", F.explode(_suffixes(F.col("unit"), model.order)))
    nodes = edges.selectExpr(
        "unit", "explode(array(edge, -shiftright(edge, 8))) AS node"
    )
    log_prob = F.coalesce(F.sum("weight"), F.lit(0.0)) - math.log10(ALPHABET_SIZE)
    return (
        nodes.join(weights, "node", "left").groupBy("unit").agg(log_prob.alias("value"))
    )


def _order_marker(order: int) -> int:
    """Return the leading marker bit of an edge whose context has ``order`` bytes."""
    return 1 << 8 * (order + 1)


def _has_order(order: int) -> Column:
    return F.col("edge").between(_order_marker(order), 2 * _order_marker(order) - 1)


def _suffix(edge: Column, order: int) -> Column:
    return edge.bitwiseAND(_order_marker(order) - 1) + _order_marker(order)


def _suffixes(edge: Column, order: int) -> Column:
    return F.array(*(_suffix(edge, suffix_order) for suffix_order in range(order + 1)))


def _backoff_edge(order: int) -> Column:
    """Return the same symbol's edge in the next shorter context, or null for the empty context."""
    cases = (F.when(_has_order(n + 1), _suffix(F.col("edge"), n)) for n in range(order))
    return F.coalesce(*cases, F.lit(None).cast("long"))


def _longest_edge_splitter(order: int) -> UnitSplitter:
    def split(texts: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_bytes(normalize_texts(texts))
        separator = np.array([END] + [START] * order, np.uint8)
        insert_positions = np.repeat(offsets, len(separator))
        padded = np.insert(data, insert_positions, np.tile(separator, len(offsets)))
        edges = np.ones(len(padded) - order, np.int64)
        for step in range(order + 1):
            edges <<= 8
            edges |= padded[step : step + len(edges)]
        text_idx = np.arange(len(offsets))
        starts = offsets + text_idx * len(separator) + 1
        return to_list_array(
            edges[ranges(starts[:-1], np.diff(offsets) + 1)], offsets + text_idx
        )

    return UnitSplitter(split, "long")
