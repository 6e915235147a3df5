"""Exact top-k maximum inner product search over integer vectors.

Items are scanned in descending norm order and pruned with two Cauchy-Schwarz bounds (Li et al.,
"FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems", 2017):

* a query terminates early once its norm times the next item's norm is below its k-th score;
* in the items' SVD basis, the partial inner product over the leading coordinates plus the product
  of the residual norms is an upper bound on the score. Only pairs that pass are scored exactly.

Items are partitioned into blocks by norm, and queries by hash. Each task holds one block of each,
so neither side is broadcast. The block with the largest norms is searched first, and each query is
then shuffled only to blocks that can still beat its k-th score. Duplicate vectors tie for every
query, so all but those with the lowest ids are dropped before the search.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tasks import Batches, map_batches, ship_package
from rowtide.llm.texts import offsets_to_parent_indices, matrix_to_list_array
from rowtide.operators.ordering import with_sliced_windows, sum_preceding
from rowtide.storage import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
# The inner product of two vectors with norms below this fits in 64 bits.
_MAX_NORM = 2.0**31
# Caps the size of the rotation matrix. Any further coordinates stay in the residual.
_ROTATED_COORDINATES = 1024
# Fraction of the singular value sum covered by the coordinates in the partial inner product.
_LEADING_ENERGY_RATIO = 0.9
# Bounds are relaxed by this fraction of the product of the norms. They are summed in float32,
# whose rounding error over all rotated coordinates is less than a tenth of this tolerance.
_BOUND_TOLERANCE = 1e-3
_QUERY_TILE, _ITEM_TILE = 256, 2048
_VALUES_PER_BATCH = 1 << 20


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null on 32-bit overflow."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` items per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer array ``vector``. Ties are broken by lowest id, and
    a query with fewer than ``k`` candidates returns them all. Vectors are zero-padded to the same
    dimension. Rows are dropped if their id, vector or any component is null, or if their norm is
    at least 2**31, since scores could overflow. For duplicate ids, the lexicographically greatest
    vector is used. The result is empty if either input is empty.

    ``block_values`` is the approximate maximum number of components per block. It affects only
    performance.
    """
    spark = items.sparkSession
    shape_metrics = {"rows": F.count("*"), "width": F.max(F.size("vector"))}
    queries, query_shape = materialize_with_metrics(
        _filter_valid_vectors(queries), **shape_metrics
    )
    items, item_shape = materialize_with_metrics(
        _limit_duplicate_vectors(_filter_valid_vectors(items), k), **shape_metrics
    )
    if not (query_shape["rows"] and item_shape["rows"] and k > 0):
        return _rank_top_k(spark.createDataFrame([], _MATCHES_SCHEMA), k)

    width = max(query_shape["width"], item_shape["width"], 1)
    max_rows = max(block_values // width, k + 1)

    def rows_per_block(rows: int, tile_size: int) -> int:
        return min(
            max_rows,
            max(math.ceil(rows / spark.sparkContext.defaultParallelism), tile_size),
        )

    items = _assign_blocks_by_norm(
        items, rows_per_block(item_shape["rows"], _ITEM_TILE)
    )
    search = _make_block_search(
        _compute_svd_basis(items, width), width, k, exclude_self
    )
    # The first pass has only one item block, so it needs smaller query blocks to use all cores.
    num_small_blocks = math.ceil(
        query_shape["rows"] / rows_per_block(query_shape["rows"], _QUERY_TILE)
    )
    num_large_blocks = math.ceil(query_shape["rows"] / max_rows)

    initial_queries = queries.withColumns(
        {"floor": F.lit(-math.inf), "item_block": F.lit(0).cast("long")}
    )
    initial_matches = materialize(
        search(initial_queries, items.filter("item_block = 0"), num_small_blocks)
    )
    routed_queries, min_norm = _with_candidate_blocks(
        queries, initial_matches, items, k
    )
    candidates = items.filter((F.col("item_block") > 0) & (F.col("length") >= min_norm))
    return _rank_top_k(
        initial_matches.union(search(routed_queries, candidates, num_large_blocks)), k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    norm = F.sqrt(squared_norm)
    return (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.col("vec_id").isNotNull() & (norm < _MAX_NORM))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids per distinct vector, allowing for an excluded self-match.

    Spark applies the limit in each task before the shuffle, so heavy duplication causes no skew.
    """
    row_num = F.row_number().over(
        Window.partitionBy("length", "vector").orderBy("vec_id")
    )
    return (
        items.withColumn("copy", row_num)
        .filter(F.col("copy") <= max(k, 0) + 1)
        .drop("copy")
    )


def _assign_blocks_by_norm(items: DataFrame, block_rows: int) -> DataFrame:
    keyed = items.withColumns(
        {"all": F.lit(0), "shortness": F.expr("-bigint(length * length)")}
    )
    ranked = with_sliced_windows(
        keyed, ["all"], ["shortness", "vec_id"], longer=sum_preceding(F.lit(1))
    )
    return materialize(
        ranked.selectExpr(*items.columns, f"longer DIV {block_rows} AS item_block")
    )


def _with_candidate_blocks(
    queries: DataFrame, matches: DataFrame, items: DataFrame, k: int
) -> tuple[DataFrame, float]:
    """Pair each query with the remaining item blocks that could improve its top ``k``.

    Also returns the minimum norm an item needs to be a candidate for any query.
    """
    kth_score = F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    thresholds = matches.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    min_norm = F.coalesce(
        F.try_divide("floor", F.col("length") * (1 + _BOUND_TOLERANCE)), F.lit(0.0)
    )
    queries, query_metrics = materialize_with_metrics(
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        .withColumn("needed", min_norm),
        shortest=F.min("needed"),
    )
    blocks, block_metrics = materialize_with_metrics(
        items.groupBy("item_block").agg(F.max("length").alias("longest")),
        last=F.max(
            F.when(F.col("longest") >= query_metrics["shortest"], F.col("item_block"))
        ),
    )
    block_ids = F.sequence(
        F.lit(1).cast("long"), F.lit(max(block_metrics["last"] or 0, 1))
    )
    pairs = queries.withColumn("item_block", F.explode(block_ids)).join(
        blocks, "item_block"
    )
    return pairs.filter("longest >= needed"), query_metrics["shortest"]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    offsets = vectors.offsets.to_numpy()
    offsets = offsets - offsets[0]
    rows = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = vectors.flatten().to_numpy()
    return matrix


def _compute_svd_basis(items: DataFrame, width: int) -> np.ndarray:
    """Compute the items' leading right singular vectors, as columns, from their Gram matrix."""
    num_dims = min(width, _ROTATED_COORDINATES)

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((num_dims, num_dims))
        step = max(_VALUES_PER_BATCH // width, 1)
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = _to_padded_matrix(batch["vector"].slice(start, step), width)[
                    :, :num_dims
                ]
                gram += rows.T.astype(float) @ rows.astype(float)
        yield pa.record_batch({"entries": matrix_to_list_array(gram.reshape(1, -1))})

    gram_entries = (
        map_batches(
            items.select("vector"), compute_partial_gram, "entries array<double>"
        )
        .select(F.posexplode("entries"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    gram = (
        gram_entries.toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
        .reshape(num_dims, num_dims)
    )
    basis, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    cum_energy = np.sqrt(eigenvalues).cumsum()
    return basis[
        :, : np.searchsorted(cum_energy, _LEADING_ENERGY_RATIO * cum_energy[-1]) + 1
    ]


def _make_block_search(
    basis: np.ndarray, width: int, k: int, exclude_self: bool
) -> Callable[[DataFrame, DataFrame, int], DataFrame]:
    """Return a function that finds each query's top ``k`` items in its assigned ``item_block``."""

    def search_block_pair(queries: pa.Table, items: pa.Table) -> pa.Table:
        matches = [np.empty((3, 0), np.int64)]
        if len(queries) and len(items):
            sorted_items = items.sort_by(
                [("length", "descending"), ("vec_id", "ascending")]
            )
            block = _ProjectedVectors(sorted_items, basis, width)
            for start in range(0, len(queries), _QUERY_TILE):
                tile = queries.slice(start, _QUERY_TILE)
                thresholds = tile["floor"].to_numpy().copy()
                matches.append(
                    _find_top_k(
                        _ProjectedVectors(tile, basis, width),
                        thresholds,
                        block,
                        k,
                        exclude_self,
                    )
                )
        return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])

    def search(
        queries: DataFrame, items: DataFrame, num_query_blocks: int
    ) -> DataFrame:
        ship_package(items.sparkSession)
        query_block = F.pmod(F.xxhash64("vec_id"), F.lit(num_query_blocks))
        all_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_query_blocks - 1))
        )
        left = queries.withColumn("query_block", query_block).groupBy(
            "query_block", "item_block"
        )
        right = items.withColumn("query_block", all_blocks).groupBy(
            "query_block", "item_block"
        )
        return left.cogroup(right).applyInArrow(search_block_pair, _MATCHES_SCHEMA)

    return search


class _ProjectedVectors:
    """Exact vectors with their projections onto the SVD basis and their residual norms.

    The inner product of two ``bounding`` rows is the partial inner product plus the residual bound.
    """

    def __init__(self, rows: pa.Table, basis: np.ndarray, width: int):
        self.ids = rows["vec_id"].to_numpy()
        self.length = rows["length"].to_numpy()
        self.exact = _to_padded_matrix(rows["vector"].combine_chunks(), width)
        projected = self.exact[:, : len(basis)].astype(float) @ basis
        residual_norms = np.sqrt(
            np.maximum(self.length**2 - (projected**2).sum(axis=1), 0)
        )
        self.bounding = np.column_stack([projected, residual_norms]).astype(np.float32)


def _find_top_k(
    queries: _ProjectedVectors,
    thresholds: np.ndarray,
    items: _ProjectedVectors,
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    """Return each query's top ``k`` matches as three rows: query ids, item ids and scores.

    Items scoring below a query's threshold are pruned. ``thresholds`` is updated in place.
    """
    top_k = np.empty((3, 0), np.int64)
    start, tile_size = 0, 2 * k
    while start < len(items.ids):
        norm_bounds = queries.length * items.length[start]
        active_queries = np.flatnonzero(
            norm_bounds * (1 + _BOUND_TOLERANCE) >= thresholds
        )
        if not len(active_queries):
            break
        tile = slice(start, start + tile_size)
        upper_bounds = queries.bounding[active_queries] @ items.bounding[tile].T
        cutoffs = (thresholds - _BOUND_TOLERANCE * norm_bounds)[
            active_queries, None
        ].astype(np.float32)
        rows, columns = np.divmod(
            np.flatnonzero(upper_bounds >= cutoffs), upper_bounds.shape[1]
        )
        query_no = active_queries[rows]
        item_no = start + columns
        scores = _exact_scores(queries.exact, query_no, items.exact, item_no)
        is_match = scores >= thresholds[query_no]
        if exclude_self:
            is_match &= queries.ids[query_no] != items.ids[item_no]
        top_k = np.hstack(
            [top_k, np.stack([query_no, items.ids[item_no], scores])[:, is_match]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
        # Start with small tiles to raise the thresholds before scoring larger ones.
        start = start + tile_size
        tile_size = min(2 * tile_size, max(_ITEM_TILE, 2 * k))
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _exact_scores(
    queries: np.ndarray, query_no: np.ndarray, items: np.ndarray, item_no: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query_no), np.int64)
    step = max(_VALUES_PER_BATCH // items.shape[1], 1)
    for start in range(0, len(scores), step):
        batch = slice(start, start + step)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[query_no[batch]], items[item_no[batch]]
        )
    return scores
