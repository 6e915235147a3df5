import random
from itertools import pairwise

import pytest

from rowtide import storage
from rowtide.operators import graphs


def follow_pointers(targets: dict, node: int) -> tuple:
    hops = 0
    while targets.get(node) is not None:
        node, hops = targets[node], hops + 1
        if hops > len(targets):
            return None, None, None
    return node, node in targets, hops


def test_follow_pointers_resolves_chains_of_any_depth(spark, monkeypatch):
    # Cover both code paths: active walks exceed this threshold early on, then drop below it.
    monkeypatch.setattr(graphs, "_FEW_WALKS", 450)
    rng = random.Random(0)
    targets = {
        node: rng.choice([None, *rng.sample(range(220), 9)]) for node in range(200)
    }
    targets |= dict(pairwise(range(1000, 1300))) | {1299: None}
    targets |= dict(pairwise(range(2000, 2065)))
    targets |= dict(pairwise(range(3000, 3100))) | {3099: 3050, 4000: 4000}
    nodes_df = spark.createDataFrame(
        list(targets.items()), "node BIGINT, target BIGINT"
    )
    actual = sorted(map(tuple, graphs.follow_pointers(nodes_df).collect()))
    assert actual == [
        (node, *follow_pointers(targets, node)) for node in sorted(targets)
    ]


def brute_force_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_converge_in_few_iterations(spark, monkeypatch):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += pairwise(rng.sample(range(1000, 1300), 300))
    edges += pairwise(range(2000, 2300))
    edges += [(3999, leaf) for leaf in range(3000, 3300)] + [(4000, 4000), (3000, 3999)]

    saved_paths, save = [], storage.save
    monkeypatch.setattr(
        storage, "save", lambda df, path: saved_paths.append(path) or save(df, path)
    )
    components_df = graphs.connected_groups(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        brute_force_components(edges).items()
    )
    assert len(saved_paths) < 50
    assert [path for path in saved_paths if storage.exists(spark, path)] == saved_paths[
        -2:
    ]


@pytest.mark.parametrize(
    ("function", "schema"),
    [
        (graphs.follow_pointers, "node INT, target INT"),
        (graphs.connected_groups, "a INT, b INT"),
    ],
)
def test_empty_graphs(spark, function, schema):
    assert function(spark.createDataFrame([], schema)).count() == 0
