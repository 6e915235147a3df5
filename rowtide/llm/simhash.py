"""SimHash near-duplicate detection using a grid join on segment popcounts.

Each fingerprint is split into segments and embedded as the vector of their popcounts. Flipping one
bit changes one count by one, so the Manhattan distance between two such vectors is a lower bound on
the Hamming distance between their fingerprints.

A single high-dimensional grid has too many neighbouring cells to probe. The range join uses several
grids instead, each keyed on a subset of the coordinate groups. Vectors within distance ``r`` differ
in at most ``r`` groups, so they share a cell in at least one grid. Within a cell, candidate pairs
are filtered by the Manhattan bound and then by exact Hamming distance, and each task emits only a
spanning forest of the matches. No match is missed, and the full pair list is never materialized.

A very large near-duplicate group causes skew in some cells. These dense cells are split into
blocks, and searching each block independently already connects most of the group. A second pass
compares each block only with the points outside its cell's largest component, which avoids an
all-pairs comparison within the group.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.selection import filter_by_ids, materialize_ids, exclude_ids
from rowtide.llm.tasks import Batches, select_id_and_text, map_batches, map_text_chunks
from rowtide.llm.texts import ranges, run_start_mask, normalize_texts, texts_to_bytes
from rowtide.operators.graphs import connected_groups
from rowtide.storage import materialize, materialize_with_metrics

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 18
_POINT_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Target number of unrelated fingerprints per cell. More, finer grids are used until it is reached.
_CELL_OCCUPANCY = 512
_MAX_GRIDS = 256
# Sample one in this many fingerprints to detect dense cells.
_DENSE_CELL_SAMPLING = 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its full text.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return map_text_chunks(
        select_id_and_text(docs),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "fingerprint": _simhash_batch(chunk["text"], shingle_words),
        },
        "doc_id long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    See ``group_fingerprints`` for how components are assigned.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, with its columns unchanged.

    If several rows share that id, keep the one whose text sorts first. Rows with null ids are kept.
    """
    duplicates = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
    )
    unique_docs = exclude_ids(docs, materialize_ids(duplicates))
    tied_ids = duplicates.filter("doc_id = component_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = filter_by_ids(docs, materialize_ids(tied_ids))
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return unique_docs.union(tied_docs.groupBy("doc_id").agg(first_row).select("row.*"))


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, segment_bits: int = 2, block_size: int = 2048
) -> DataFrame:
    """Add ``component_id``, the lowest ``doc_id`` in each row's connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Fingerprints are
    deduplicated before the search, so exact copies and duplicate rows become a single point. Two
    points with the same lowest id are treated as connected. A row with a null id adds no edges; it
    gets the component of an identical fingerprint, or null. Empty input returns no rows.

    ``segment_bits`` and ``block_size`` only affect performance. Shorter segments are more
    selective, and no task holds much more than two blocks of a cell.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segment_bits must be 2, 4 or 8, with more segments than max_distance"
        )
    df = materialize(df.select("doc_id", "fingerprint"))
    points, metrics = materialize_with_metrics(
        df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        count=F.count("*"),
    )
    grids = _build_grid_masks(metrics["count"], max_distance, segment_bits)
    sample = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(_DENSE_CELL_SAMPLING)) == 0
    )
    num_blocks = F.ceil(F.count("*") * _DENSE_CELL_SAMPLING / block_size).alias(
        "blocks"
    )
    dense_cells, metrics = materialize_with_metrics(
        _assign_grid_cells(sample, grids, segment_bits)
        .groupBy("cell")
        .agg(num_blocks)
        .filter("blocks > 1"),
        count=F.count("*"),
    )
    block = F.expr("pmod(xxhash64(cell, fingerprint), coalesce(blocks, 1))")
    cells = _assign_grid_cells(points, grids, segment_bits).join(
        dense_cells, "cell", "left"
    )
    tiles = cells.withColumn("tile", F.xxhash64("cell", block))
    points = _merge_components(points, tiles, max_distance)
    if metrics["count"]:
        points = materialize(points)
        dense_points = _assign_grid_cells(points, grids, segment_bits).join(
            dense_cells, "cell"
        )
        tiles = _build_cross_component_tiles(
            materialize(dense_points.withColumn("block", block)), block_size
        )
        points = _merge_components(points, tiles, max_distance)
    return df.join(points, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "node AS component_id"
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = texts_to_bytes(normalize_texts(texts))
    non_empty = np.flatnonzero(np.diff(offsets))
    spaces = np.flatnonzero(data == ord(" "))
    word_starts = np.sort(
        np.concatenate([offsets[non_empty], spaces + 1]), kind="stable"
    )
    word_ends = np.sort(np.concatenate([offsets[non_empty + 1], spaces]), kind="stable")
    word_offsets = np.searchsorted(word_starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_word = ranges(word_offsets[:-1], shingle_counts)
    last_word = first_word + np.repeat(
        np.minimum(word_counts, shingle_words) - 1, shingle_counts
    )
    starts = word_starts[first_word]
    ends = word_ends[last_word]
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)

    content = data.tobytes()
    votes = np.zeros((len(texts), 64))
    for start in range(0, len(text_idx), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        shingles = [
            content[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts = np.bincount(
                text_idx[batch] * 256 + values, minlength=len(texts) * 256
            )
            votes[:, 8 * byte : 8 * byte + 8] += (
                counts.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS
            )
    return (
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two vectors is the popcount of their XOR.
    """
    encoded = F.lit(0).cast("long")
    for shift in range(0, 64, segment_bits):
        segment = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(
            2**segment_bits - 1
        )
        unary = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.bit_count(segment))
            - 1
        )
        encoded = encoded.bitwiseOR(F.shiftleft(unary, shift))
    return encoded


def _build_grid_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Build one signed bitmask per grid, selecting the coordinates that the grid is keyed on."""
    segments = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_occupancy(groups: int) -> float:
        return num_points * collision_prob ** (
            segments * (groups - max_distance) / groups
        )

    groups = min(max_distance + 2, segments)
    while (
        estimate_occupancy(groups) > _CELL_OCCUPANCY
        and groups < segments
        and math.comb(groups + 1, max_distance) <= _MAX_GRIDS
    ):
        groups += 1
    group_masks = [
        sum(
            (2**segment_bits - 1) << (s * segment_bits)
            for s in range(group, segments, groups)
        )
        for group in range(groups)
    ]
    grids = [sum(subset) for subset in combinations(group_masks, groups - max_distance)]
    return np.array(grids, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(
    points: DataFrame, grids: list[int], segment_bits: int
) -> DataFrame:
    """Explode each point into one row per grid, with its segment ``counts`` and ``cell`` key."""
    return (
        points.withColumn(
            "counts", segment_popcounts(F.col("fingerprint"), segment_bits)
        )
        .withColumn("grid", F.explode(F.lit(grids)))
        .selectExpr(
            "fingerprint", "node", "counts", "xxhash64(grid, counts & grid) AS cell"
        )
    )


def _build_cross_component_tiles(dense_points: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each block of a cell with the points outside its largest component.

    Those points are split into parts of about ``block_size``, with one tile per block and part.
    """
    non_main_count = F.sum("count") - F.max("count")
    main_components = (
        dense_points.groupBy("cell", "node")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("node", "count").alias("main"),
            F.ceil(non_main_count / block_size).alias("parts"),
        )
        .filter("parts > 0")
    )
    block_tiles = (
        "transform(sequence(0, parts - 1), part -> xxhash64(cell, block, part))"
    )
    part_id = "pmod(xxhash64(fingerprint), parts)"
    part_tiles = (
        f"transform(sequence(0, blocks - 1), other -> xxhash64(cell, other, {part_id}))"
    )
    tiles = F.expr(
        f"array_union({block_tiles}, if(node = main, array(), {part_tiles}))"
    )
    return dense_points.join(materialize(main_components), "cell").withColumn(
        "tile", F.explode(tiles)
    )


def _merge_components(
    points: DataFrame, tiles: DataFrame, max_distance: int
) -> DataFrame:
    """Set each point's ``node`` to the lowest node connected to it by matches within ``tiles``."""
    partitioned = tiles.select("tile", "counts", "fingerprint", "node").repartition(
        "tile"
    )
    edges = map_batches(
        partitioned.sortWithinPartitions("tile"),
        lambda batches: (
            _find_spanning_edges(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        ),
        "a long, b long",
    )
    return points.join(connected_groups(edges), "node", "left").select(
        "fingerprint", F.coalesce("lowest", "node").alias("node")
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _POINT_BATCH_SIZE:
            rows = pa.concat_batches(buffer)
            tile = rows["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile, tile[-1])
            yield rows[:last_tile_start]
            buffer = [rows[last_tile_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges from each node to the lowest node in its component within these tiles."""
    tile, counts, fingerprint, node = (column.to_numpy() for column in tiles.columns)
    # View as unsigned, since NumPy counts the bits of the absolute value for negative numbers.
    counts = counts.view(np.uint64)
    fingerprint = fingerprint.view(np.uint64)
    nodes, node_idx = np.unique(node, return_inverse=True)
    parent = np.arange(len(nodes))
    tile_starts = np.flatnonzero(run_start_mask(tile))
    tile_sizes = np.diff(tile_starts, append=len(tile))
    remaining_in_tile = np.repeat(tile_starts + tile_sizes - 1, tile_sizes) - np.arange(
        len(tile)
    )

    # Compare each point with all later points in its tile, one row offset per iteration.
    order = np.argsort(-remaining_in_tile, kind="stable")
    ordered_counts = counts[order]
    active_per_offset = np.cumsum(np.bincount(remaining_in_tile)[::-1])[::-1]
    for offset, active in enumerate(active_per_offset[1:], start=1):
        manhattan = np.bitwise_count(
            ordered_counts[:active] ^ counts[offset:][order[:active]]
        )
        matches = order[np.flatnonzero(manhattan <= max_distance)]
        matches = matches[
            np.bitwise_count(fingerprint[matches] ^ fingerprint[matches + offset])
            <= max_distance
        ]
        _union_sets(parent, node_idx[matches], node_idx[matches + offset])
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes[non_roots], "b": nodes[_find_roots(parent, non_roots)]}
    )


def _find_roots(parent: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parent[members]
    while not np.array_equal(ancestors := parent[roots], roots):
        parent[members] = roots = ancestors
    return roots


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest, keeping the lowest member as the root."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
