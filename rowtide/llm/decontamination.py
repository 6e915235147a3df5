"""Detect benchmark passages in training text, including near matches with substituted words.

A spaced seed hashes only the token positions marked 1 in its mask, so a substitution at a 0
position does not change it (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to
benchmark seeds, and the tokens around each hit are compared to verify the overlap.

A bounded-size Bloom filter drops almost all non-matching seeds on the map side. It has no false
negatives, and the benchmark itself is matched with a join, so it can be arbitrarily large. Hits on
a passage shared by many documents stay distributed across tasks, which avoids skew.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import let
from rowtide.llm.joins import skew_safe_join
from rowtide.llm.selection import materialize_ids, exclude_ids
from rowtide.llm.tasks import map_text_chunks, sanitized_text
from rowtide.llm.texts import (
    HASH_MULTIPLIER,
    bytes_to_texts,
    matrix_to_list_array,
    split_words,
    texts_to_bytes,
)
from rowtide.storage import materialize

_BLOOM_FILTER_BITS = 28
_NO_TOKEN = 0
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
# Scripts written without spaces are tokenized one character at a time.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned tokens with at most ``max_substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. Items with fewer than
    ``min_item_tokens`` tokens are too common to count as contamination.

    The masks are validated to be lossless: for any placement of substitutions in a window, at least
    one mask fits inside the window without hashing a substituted token.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_tokens: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if (
            not 0
            < min(map(len, self.masks))
            <= self.min_item_tokens
            <= self.window
            <= 32
        ):
            raise ValueError("need shortest mask <= min_item_tokens <= window <= 32")
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"the masks miss substitutions at {substituted}")


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` that overlap anywhere in their text.

    ``first_token`` and ``end_token`` are the zero-based, end-exclusive bounds of the overlaps in
    the document. ``item_share`` is the fraction of the item spanned from its first to its last
    overlap, and ``substitutions`` is the minimum across all overlaps.

    Tokens are case-folded runs of letters and digits, compared by a 64-bit hash, so case,
    punctuation and whitespace are ignored. Null and empty texts never match. Rows with the same id
    are aggregated together. Empty input on either side returns no rows.
    """
    overlaps_df = _find_overlap_windows(
        docs, _extract_benchmark_seeds(benchmark, rule), rule
    )
    return overlaps_df.groupBy("doc_id", "item_id").agg(
        F.expr("min(in_doc + shift) AS first_token"),
        F.expr("max(in_doc + shift + size) AS end_token"),
        _item_coverage(),
        F.min("substitutions").alias("substitutions"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (items matched) per row of ``docs``.

    ``item_id`` and ``item_share`` describe the item with the highest coverage, and are null for
    clean documents. Items with identical text are all counted, but only the one with the lowest id
    is searched for. Edge cases are handled as in ``find_overlaps``.
    """
    canonical_df = _extract_benchmark_seeds(benchmark, rule).join(
        _group_duplicate_items(benchmark), F.expr("id <=> original")
    )
    doc_matches_df = (
        _find_overlap_windows(docs, canonical_df.drop("original"), rule, "item.copies")
        .groupBy("doc_id", "item_id", "copies")
        .agg(_item_coverage())
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sum("copies").alias("items"),
            F.expr("min_by(item_id, struct(-item_share, item_id)) AS item_id"),
            F.max("item_share").alias("item_share"),
        )
    )
    return (
        docs.select("doc_id")
        .join(doc_matches_df, F.expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "item_id",
            "item_share",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop all rows with the id of a document that overlaps a benchmark item.

    The schema is unchanged and rows with a null id are kept. Passages shared by several items are
    deduplicated before the search. Edge cases are handled as in ``find_overlaps``.
    """
    # Cap a seed's distance to either end of its item at one window; more has no effect on matching.
    capped_position = f"least(place, {rule.window})"
    passages_df = _extract_benchmark_seeds(benchmark, rule).selectExpr(
        "seed",
        "0L AS id",
        f"{capped_position} AS place",
        f"{capped_position} + least(tokens - place, {rule.window}) AS tokens",
        "around",
    )
    contaminated_ids = (
        _find_overlap_windows(docs, passages_df.distinct(), rule)
        .select("doc_id")
        .distinct()
    )
    return exclude_ids(docs, materialize_ids(contaminated_ids))


def _find_overlap_windows(
    docs: DataFrame, seeds_df: DataFrame, rule: OverlapRule, *extra_cols: str
) -> DataFrame:
    """Join document and benchmark seeds, returning one row per verified window around each hit."""

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select("seed", F.struct(*df.drop("seed").columns).alias(side))

    items_df = materialize(pack_columns(seeds_df, "item"))
    candidates_df = pack_columns(
        _extract_seeds(docs, "doc_id", rule, _build_seed_bloom_filter(items_df)), "doc"
    )
    return skew_safe_join(
        candidates_df,
        items_df,
        "seed",
        row_values=len(seeds_df.columns) + 2 * rule.window,
    ).select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.col("doc.place").alias("in_doc"),
        F.col("item.place").alias("in_item"),
        F.col("item.tokens").alias("item_tokens"),
        *extra_cols,
        F.inline(
            let(
                _token_match_mask(),
                lambda match_mask: _verified_windows(match_mask, rule),
            )
        ),
    )


def _item_coverage() -> Column:
    covered_tokens = F.expr("max(in_item + shift + size) - min(in_item + shift)")
    return (covered_tokens / F.max("item_tokens")).alias("item_share")


def _group_duplicate_items(benchmark: DataFrame) -> DataFrame:
    """Group ids with identical texts, returning the lowest (``original``) and count (``copies``)."""
    return (
        benchmark.select(
            F.col("item_id").cast("long"), F.xxhash64(sanitized_text()).alias("text")
        )
        .groupBy("item_id")
        .agg(F.expr("bit_xor(DISTINCT text) AS texts"))
        .groupBy("texts")
        .agg(F.min("item_id").alias("original"), F.count("*").alias("copies"))
        .drop("texts")
    )


def _extract_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    return _extract_seeds(
        benchmark, "item_id", rule, lambda seeds: np.arange(len(seeds))
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of odd-valued token hashes and each text's offsets into it."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    data, offsets = texts_to_bytes(normalized)
    words = split_words(
        bytes_to_texts(data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets)
    )
    tokens = pc.dictionary_encode(words.values)
    vocabulary = map(str.casefold, tokens.dictionary.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ) | np.uint64(1)
    return hashes[tokens.indices.to_numpy()], words.offsets.to_numpy().astype(np.int64)


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    rule: OverlapRule,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract seeds that pass ``seed_filter``, with position (``place``) and context (``around``)."""
    # Any window containing a full seed lies within these offsets from the seed's first token.
    context_offsets = np.arange(min(map(len, rule.masks)) - rule.window, rule.window)

    def extract_chunk_seeds(chunk: pa.RecordBatch) -> dict:
        tokens, text_offsets = hash_tokens(chunk["text"])
        seeds_per_mask = []
        for mask_idx, mask in enumerate(rule.masks):
            seeds = np.full(max(len(tokens) - len(mask) + 1, 0), mask_idx, np.uint64)
            for offset in _get_mask_offsets(mask):
                seeds += tokens[offset : offset + len(seeds)]
                seeds *= HASH_MULTIPLIER
            positions = seed_filter(seeds)
            text_idx = np.searchsorted(text_offsets, positions, side="right") - 1
            selected = np.stack([seeds[positions].view(np.int64), positions, text_idx])
            seeds_per_mask.append(
                selected[:, positions + len(mask) <= text_offsets[text_idx + 1]]
            )
        seeds, positions, text_idx = np.hstack(seeds_per_mask)
        start = text_offsets[text_idx]
        end = text_offsets[text_idx + 1]
        context_idx = positions[:, None] + context_offsets
        in_bounds = (context_idx >= start[:, None]) & (context_idx < end[:, None])
        context = np.where(
            in_bounds, tokens.view(np.int64)[context_idx * in_bounds], _NO_TOKEN
        )
        return {
            "seed": seeds,
            "id": chunk["id"].take(text_idx),
            "place": positions - start,
            "tokens": end - start,
            "around": matrix_to_list_array(context),
        }

    return map_text_chunks(
        df.select(F.col(id_column).cast("long").alias("id"), sanitized_text()),
        extract_chunk_seeds,
        "seed long, id long, place long, tokens long, around array<long>",
    )


def _build_seed_bloom_filter(items_df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of the benchmark seeds and return a function that probes it.

    The function returns the indices of all matching seeds, plus a few false positives. Each seed
    sets two bits in the word addressed by its highest bits. The filter has about four words per
    seed and is capped at ``2 ** _BLOOM_FILTER_BITS`` bits.
    """
    index_bits = min(items_df.count().bit_length() + 2, _BLOOM_FILTER_BITS - 6)
    seed_bits = F.expr(
        "shiftleft(1L, int((seed >> 20) & 63)) | shiftleft(1L, int((seed >> 26) & 63))"
    )
    nonzero_words = (
        items_df.groupBy(F.shiftrightunsigned("seed", 64 - index_bits).alias("word"))
        .agg(F.bit_or(seed_bits).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_words = items_df.sparkSession.sparkContext.broadcast(words)

    def probe(seeds: np.ndarray) -> np.ndarray:
        word = broadcast_words.value[(seeds >> (64 - index_bits)).view(np.int64)]
        return np.flatnonzero(
            word >> (seeds >> 20 & 63) & word >> (seeds >> 26 & 63) & 1
        )

    return probe


def _token_match_mask() -> Column:
    """Build a bitmask of the matching context tokens of a hit; the last token is the lowest bit."""
    matches = F.zip_with(
        "doc.around", "item.around", lambda a, b: (a == b) & (a != _NO_TOKEN)
    )
    return F.aggregate(
        matches, F.lit(0).cast("long"), lambda acc, bit: 2 * acc + bit.cast("long")
    )


def _verified_windows(match_mask: Column, rule: OverlapRule) -> Column:
    """Return the overlaps around a hit as ``shift`` from the seed, ``size`` and ``substitutions``."""
    size = F.least(F.col("item.tokens"), F.lit(rule.window)).cast("int")
    max_mismatches = F.when(size == rule.window, rule.max_substitutions).otherwise(0)

    def score_window(shift: Column) -> Column:
        bits = F.call_function("shiftright", match_mask, rule.window - shift - size)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), size) - 1
        mismatches = size - F.bit_count(bits.bitwiseAND(mask))
        return F.struct(
            shift.alias("shift"), size.alias("size"), mismatches.alias("substitutions")
        )

    def is_overlap(window: Column) -> Column:
        within_doc, within_item = (
            (F.col(f"{side}.place") + window["shift"]).between(
                0, F.col(f"{side}.tokens") - size
            )
            for side in ("doc", "item")
        )
        is_match = window["substitutions"] <= max_mismatches
        return is_match & within_doc & within_item & (size >= rule.min_item_tokens)

    shifts = F.sequence(F.lit(min(map(len, rule.masks)) - rule.window), F.lit(0))
    return F.filter(F.transform(shifts, score_window), is_overlap)
