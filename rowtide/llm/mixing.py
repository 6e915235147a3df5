"""Sample documents from overlapping sources to match target mixture weights.

1. Document sizes are aggregated by membership pattern: the set of sources a document belongs to.
2. A minimum-cost flow allocates each pattern's tokens to the source quotas, keeping repetition as
   low and as even as possible.
3. Each pattern's documents are ordered on a ring by a seeded hash (``draw``). Its sources are
   assigned consecutive arcs, wrapping around the ring once per epoch. Each copy of a document goes
   to the arc containing its midpoint. The gap at the end of the last arc is filled with the
   best-fitting document among those that follow.

An arc is defined by the hashes at its two boundaries. These are computed from aggregates without
sorting the documents, and applying a plan requires no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.expressions import named
from rowtide.llm.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from rowtide.storage import materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_TEXT = pa.string()
_LONG = pa.int64()
_PATTERN = pa.list_(pa.string())
_SOURCE_SCHEMA = pa.struct(
    dict(source=_TEXT, source_size=_LONG, target=pa.float64(), routed=_LONG)
)
_ARC_SCHEMA = pa.struct(
    dict(source=_TEXT, laps=pa.int32(), from_draw=_LONG, to_draw=_LONG, filler=_LONG)
)
_PATTERN_ARCS_SCHEMA = pa.struct(dict(pattern=_PATTERN, arcs=pa.list_(_ARC_SCHEMA)))
_SEARCH_SCHEMA = pa.struct(
    dict(pattern=_PATTERN, place=_LONG, before=_LONG, prefix=_LONG)
)
_GAP_SCHEMA = pa.struct(dict(pattern=_PATTERN, gap=_LONG, low=_LONG, high=_LONG))

_SAMPLE_HASH_BITS = 62
# Search range for a filler document, as a multiple of the size of the document that did not fit.
_FILLER_SEARCH_RANGE = 64


class _CoveringDocument(NamedTuple):
    """The document covering a ring offset; ``inside`` is how much of it precedes that offset."""

    draw: int = 0
    size: int = 0
    inside: int = 0

    @property
    def cut(self) -> int:
        """The exclusive upper hash bound for documents whose midpoint precedes the offset."""
        return self.draw + (self.size < 2 * self.inside)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` holds the ``source_size``, ``target`` and ``routed`` token counts per ``source``.
    """

    sources: DataFrame
    arcs: DataFrame
    seed: int


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total ``size`` of the documents.

    ``sources`` is an array of source names. ``weights`` is a mapping from name to weight, or a
    callable that builds one from all names, sorted by code point with nulls last. Each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources by weight. When sources compete for the same documents, ``routed`` may be less than
    ``target``.

    A null name is treated as a regular source. Sources with no weight and documents with no source
    are not sampled. Null or negative sizes count as 0. Duplicate rows are all counted, and rows
    with the same ``doc_id`` and sources are sampled the same number of times. Empty input returns
    an empty plan.

    One row per membership pattern is collected to the driver and broadcast. Raises ``ValueError``
    if there are more than ``max_patterns`` patterns.
    """
    hashed_df = materialize(
        docs.select(
            _source_pattern(sources).alias("pattern"),
            _sample_hash(seed).alias("draw"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    sizes = _collect_pattern_sizes(hashed_df, max_patterns)
    source_sizes = Counter()
    for pattern, pattern_size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_size))
    names = sorted(source_sizes, key=_name_sort_key)
    source_weights = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        {name: source_weights.get(name, 0) for name in names},
        {name: max_repeats * source_sizes[name] for name in names},
        Fraction(share) * sum(sizes.values()),
    )
    flow = solve_min_cost_flow(
        sizes, {name: round(targets[name]) for name in names}, max_repeats
    )
    routed = Counter()
    for allocation in flow.values():
        routed.update(allocation)
    summary = [
        (name, source_sizes[name], float(targets[name]), routed[name]) for name in names
    ]
    return MixPlan(
        _create_broadcast_table(hashed_df, summary, _SOURCE_SCHEMA),
        _assign_arcs(hashed_df, sizes, flow),
        seed,
    )


def with_mix(
    docs: DataFrame, sources: Column, plan: MixPlan, name: str = "taken_for"
) -> DataFrame:
    """Set column ``name`` to an array holding the assigned source of each sampled copy of the row.

    Documents are never split, so an arc can be off by up to half a document at each boundary.
    """
    other_cols = (
        F.col("row")[column].alias(column) for column in docs.columns if column != name
    )
    return _apply(docs, sources, plan).select(
        *other_cols, F.col("taken_for").alias(name)
    )


def apply_mix(docs: DataFrame, sources: Column, plan: MixPlan) -> DataFrame:
    """Return each row as many times as the plan samples it, with the schema unchanged."""
    return (
        _apply(docs, sources, plan)
        .select("row", F.explode("taken_for"))
        .select("row.*")
    )


def _apply(docs: DataFrame, sources: Column, plan: MixPlan) -> DataFrame:
    def repeat_source(arc: Column) -> Column:
        sample_hash = F.col("draw")
        in_last_epoch = (sample_hash < arc.to_draw) | sample_hash.eqNullSafe(arc.filler)
        num_copies = (
            arc.laps
            + in_last_epoch.cast("int")
            - (sample_hash < arc.from_draw).cast("int")
        )
        return F.array_repeat(arc.source, num_copies)

    hashed_df = docs.select(
        F.struct(*map(named, docs.columns)).alias("row"),
        _source_pattern(sources).alias("pattern"),
        _sample_hash(plan.seed).alias("draw"),
    )
    assigned_sources = F.coalesce(
        F.flatten(F.transform("arcs", repeat_source)), F.array()
    )
    return hashed_df.join(plan.arcs, "pattern", "left").select(
        "row", assigned_sources.alias("taken_for")
    )


def _source_pattern(sources: Column) -> Column:
    return F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )


def _name_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple], schema: pa.StructType
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from at most one row per pattern and source."""
    table = pa.Table.from_struct_array(pa.array(rows, schema))
    return F.broadcast(df.sparkSession.createDataFrame(table))


def _collect_pattern_sizes(
    hashed_df: DataFrame, max_patterns: int
) -> dict[Pattern, int]:
    rows = (
        hashed_df.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(rows) > max_patterns:
        raise ValueError(
            f"more than {max_patterns} membership patterns; group the sources"
        )
    rows.sort(key=lambda row: [_name_sort_key(name) for name in row.pattern])
    return {tuple(pattern): size for pattern, size in rows}


def _assign_arcs(
    hashed_df: DataFrame, sizes: dict[Pattern, int], flow: dict[Pattern, Counter]
) -> DataFrame:
    """Map each pattern's allocations to consecutive arcs and resolve their boundaries to hashes."""
    ranges = {}
    for pattern, allocation in flow.items():
        position = 0
        for source in sorted(allocation, key=_name_sort_key):
            start, position = position, position + allocation[source]
            endpoints = divmod(start, sizes[pattern]), divmod(position, sizes[pattern])
            ranges.setdefault(pattern, []).append((source, *endpoints))
    boundaries = {
        (pattern, end) for pattern, arcs in ranges.items() for _, _, (_, end) in arcs
    }
    covering_docs = _find_covering_documents(hashed_df, boundaries)
    last_docs = {}
    for pattern, (*_, (source, _, (_, end))) in ranges.items():
        doc = covering_docs[pattern, end]
        last_docs[pattern] = doc._replace(inside=min(doc.inside, flow[pattern][source]))
    fillers = _find_fillers(hashed_df, sizes, last_docs)
    rows = []
    for pattern in ranges:
        arcs = [
            (
                source,
                end_epoch - start_epoch,
                covering_docs[pattern, start].cut,
                covering_docs[pattern, end].cut,
                None,
            )
            for source, (start_epoch, start), (end_epoch, end) in ranges[pattern]
        ]
        arcs[-1] = (*arcs[-1][:3], last_docs[pattern].draw, fillers.get(pattern))
        rows.append((pattern, arcs))
    return _create_broadcast_table(hashed_df, rows, _PATTERN_ARCS_SCHEMA)


def _find_covering_documents(
    hashed_df: DataFrame, boundaries: set[tuple[Pattern, int]]
) -> dict[tuple, _CoveringDocument]:
    """Find the document covering each ``(pattern, offset)`` boundary using radix selection.

    Each pass resolves one more byte of the document's hash by summing sizes over the 256 values of
    that byte. Even the largest pattern therefore needs only a few scans and no large group.
    """
    covering_docs = {(pattern, 0): _CoveringDocument() for pattern, _ in boundaries}
    searches = [
        (pattern, offset, 0, 0) for pattern, offset in boundaries - covering_docs.keys()
    ]
    running_total = F.sum("size").over(
        Window.partitionBy("pattern", "place").orderBy("longer")
    )
    for shift in range(56, -1, -8):
        if not searches:
            break
        buckets_df = (
            hashed_df.withColumn("longer", F.shiftright("draw", shift))
            .withColumn("prefix", F.shiftright("longer", 8))
            .join(
                _create_broadcast_table(hashed_df, searches, _SEARCH_SCHEMA),
                ["pattern", "prefix"],
            )
            .groupBy("pattern", "place", "before", "longer")
            .agg(F.sum("size").alias("size"), F.min("draw"), F.max("draw"))
            .withColumn("before", F.col("before") + running_total - F.col("size"))
            .filter("place > before AND place <= before + size")
        )
        searches = []
        for (
            pattern,
            offset,
            bucket_start,
            prefix,
            size,
            min_hash,
            max_hash,
        ) in buckets_df.collect():
            if min_hash == max_hash:
                covering_docs[tuple(pattern), offset] = _CoveringDocument(
                    min_hash, size, offset - bucket_start
                )
            else:
                searches.append((pattern, offset, bucket_start, prefix))
    return covering_docs


def _find_fillers(
    hashed_df: DataFrame,
    sizes: dict[Pattern, int],
    last_docs: dict[Pattern, _CoveringDocument],
) -> dict[Pattern, int]:
    """Return the hash of the document that best fills each ring's remaining gap.

    The search starts at the document covering the end of the ring's last arc.
    """

    def compute_search_width(pattern: Pattern) -> int:
        search_size = min(
            _FILLER_SEARCH_RANGE * last_docs[pattern].size, sizes[pattern]
        )
        return (search_size << _SAMPLE_HASH_BITS) // sizes[pattern]

    gaps = [
        (pattern, doc.inside, doc.draw, doc.draw + compute_search_width(pattern))
        for pattern, doc in last_docs.items()
    ]
    best_fit_df = (
        hashed_df.join(_create_broadcast_table(hashed_df, gaps, _GAP_SCHEMA), "pattern")
        .filter("draw BETWEEN low AND high")
        .groupBy("pattern", "gap", "draw")
        .agg(F.expr("abs(sum(size) - gap) AS miss"))
        .filter("miss < gap")
        .groupBy("pattern")
        .agg(F.expr("min(struct(miss, draw)).draw"))
    )
    return {
        tuple(pattern): sample_hash for pattern, sample_hash in best_fit_df.collect()
    }
