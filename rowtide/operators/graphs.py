"""Graph traversal over rows or keys, with an iteration count logarithmic in the path length.

Each iteration is materialized to shared storage. This truncates lineage, tolerates executor loss
and keeps joins between plain tables, where adaptive query execution can split the skewed
partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.storage import IntermediateTables, materialize_with_metrics

# Maximum number of 8-byte hashes to broadcast.
_FEW_WALKS = 1_000_000


def _materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the matches for each condition during the same write."""
    counts = {
        name: F.expr(f"count_if({condition})") for name, condition in conditions.items()
    }
    return materialize_with_metrics(rows, **counts)


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Follow ``target`` from each distinct ``node`` until it is null or not a known node.

    Returns ``node``, the ``end`` of its path, ``end_is_node`` and ``hops``. The last three are null
    for paths that lead into a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. A terminating path
    contains terminating paths of every shorter length, so once an iteration resolves none, all
    remaining paths lead into cycles.
    """
    initial_paths = nodes.selectExpr(
        "node",
        "coalesce(target, node) AS end",
        "if(target IS NULL, true, NULL) AS end_is_node",
        "bigint(target IS NOT NULL) AS hops",
    )
    is_resolved = "end_is_node IS NOT NULL"
    is_unresolved = "end_is_node IS NULL"
    paths, counts = _materialize_with_counts(initial_paths, going=is_unresolved)
    resolved_df = paths.filter(is_resolved)
    unresolved_df = paths.filter(is_unresolved)
    while counts["going"]:
        extended_df = _extend_paths(
            unresolved_df, resolved_df.unionByName(unresolved_df), counts["going"]
        )
        paths, counts = _materialize_with_counts(
            extended_df, ended=is_resolved, going=is_unresolved
        )
        resolved_df = resolved_df.unionByName(paths.filter(is_resolved))
        unresolved_df = paths.filter(is_unresolved)
        if not counts["ended"]:
            break
    return resolved_df.unionByName(
        unresolved_df.select("node"), allowMissingColumns=True
    )


def _extend_paths(
    going: DataFrame, all_paths: DataFrame, unresolved_count: int
) -> DataFrame:
    """Extend each unresolved path in ``going`` with the path that starts at its current end."""
    if unresolved_count <= _FEW_WALKS:
        # Prefilter with a broadcast semi-join so a few long chains don't shuffle all nodes in
        # every iteration.
        frontier_hashes = F.broadcast(going.selectExpr("xxhash64(end) AS reached"))
        all_paths = all_paths.join(
            frontier_hashes, F.expr("xxhash64(node) = reached"), "left_semi"
        )
    return (
        going.alias("walk")
        .join(all_paths.alias("onward"), F.expr("walk.end = onward.node"), "left")
        .selectExpr(
            "walk.node",
            "coalesce(onward.end, walk.end) AS end",
            "if(onward.node IS NULL, false, onward.end_is_node) AS end_is_node",
            "walk.hops + coalesce(onward.hops, 0) AS hops",
        )
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``lowest`` node in its connected component.

    ``links`` holds undirected edges ``(a, b)``; self-loops are ignored. Uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increases the edge count.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    unconverged_count = F.expr("count_if(lowest < node AND neighbours > 1)")
    previous_tables = None
    while True:
        tables = IntermediateTables(links.sparkSession)
        edges = tables.materialize(edges.distinct())
        if previous_tables:
            previous_tables.free()
        # Converged when every component is a star: no node has two smaller neighbours, or both a
        # smaller and a larger one.
        nodes, counts = materialize_with_metrics(
            _summarize_neighbours(edges),
            tables.materialize,
            unsettled=unconverged_count,
        )
        if not counts["unsettled"]:
            return nodes.select("node", "lowest")
        large_star_edges = edges.join(nodes, F.expr("low = node")).selectExpr(
            "high", "lowest AS low"
        )
        edges = _link_lower_neighbours(tables.materialize(large_star_edges), tables)
        previous_tables = tables


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return bidirectional_edges.groupBy("node").agg(
        F.expr("least(node, min(neighbour)) AS lowest"),
        F.count("*").alias("neighbours"),
    )


def _link_lower_neighbours(edges: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum (the small-star step)."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return edges.join(
        tables.materialize(min_neighbours), F.expr("high = node")
    ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
