"""Test the graph traversals against a reference breadth-first search."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_row_counts, stored
from tillhouse.operators import hierarchy


def make_chain_edges(start: int, length: int) -> list[tuple]:
    return [(node + 1, node) for node in range(start, start + length)]


def compute_ancestor_distances(edges: list[tuple]) -> dict[int, dict[int, int]]:
    parents = defaultdict(list)
    for node, parent in edges:
        parents[node].append(parent)

    def breadth_first_search(start: int) -> dict[int, int]:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for parent in parents.get(node, []):
                if parent not in distances:
                    distances[parent] = distances[node] + 1
                    queue.append(parent)
        return distances

    return {node: breadth_first_search(node) for node in parents}


def make_random_edges(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return sorted({tuple(rng.sample(range(2000, 2060), 2)) for _ in range(70)})


CYCLE_WITH_TAIL = [*make_chain_edges(200, 9), (200, 204)]
STAR = [(leaf, 300) for leaf in range(301, 700)]
FORESTS = {
    "deep": [*make_chain_edges(0, 70), *CYCLE_WITH_TAIL, *STAR, (900, 900)],
    "just_within_a_pass": make_chain_edges(0, 3),
    "just_beyond_a_pass": make_chain_edges(0, 4),
    "only_a_cycle": [(1, 2), (2, 1)],
}
# Node 41 links directly to the long chain, but its shortest path to the root is via another multi-parent node.
DETOUR = [*make_chain_edges(0, 40), (41, 40), (41, 42), (42, 0), (42, 43)]
GRAPH = [
    *DETOUR,
    *CYCLE_WITH_TAIL,
    *STAR,
    (300, 41),
    (300, 205),
    *make_random_edges(seed=3),
]


@pytest.fixture(params=["spark", "spread_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("links", FORESTS.values(), ids=FORESTS)
def test_find_roots_matches_bfs(session, links):
    distances = compute_ancestor_distances(links)
    expected = [
        (
            node,
            root,
            hops,
            "".join(f"/{path_node}" for path_node in list(ancestors)[-2::-1]),
        )
        for node, ancestors in distances.items()
        for root, hops in ancestors.items()
        if root not in distances
    ]
    roots_df = hierarchy.find_roots(
        stored(session, "node parent", links), expr("'/' || node")
    )
    assert collect_row_counts(roots_df) == Counter(expected)


@pytest.mark.parametrize("links", FORESTS.values(), ids=FORESTS)
def test_find_ancestors_matches_bfs(spread_spark, links):
    expected = [
        (node, *entry)
        for node, ancestors in compute_ancestor_distances(links).items()
        for entry in ancestors.items()
        if entry[1]
    ]
    assert collect_row_counts(
        hierarchy.find_ancestors(stored(spread_spark, "node parent", links))
    ) == Counter(expected)


def test_find_tops_matches_bfs(session):
    distances = compute_ancestor_distances(GRAPH)
    expected = []
    for node, ancestors in distances.items():
        expected += [
            (node, root, hops)
            for root, hops in ancestors.items()
            if root not in distances
        ] or [(node, None, None)]
    assert (41, 0, 2) in expected
    assert collect_row_counts(
        hierarchy.find_tops(stored(session, "node parent", GRAPH))
    ) == Counter(expected)


def test_find_components_matches_bfs(session):
    reachable = compute_ancestor_distances([*GRAPH, *(edge[::-1] for edge in GRAPH)])
    members = defaultdict(list)
    for node, component in hierarchy.find_components(
        stored(session, "node parent", GRAPH)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, set(map(frozenset, reachable.values())))
    )


@pytest.mark.parametrize(
    "walk", [hierarchy.find_roots, hierarchy.find_tops, hierarchy.find_components]
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, walk):
    calls, materialize = [], hierarchy.materialize
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df, label: calls.append(label) or materialize(df, label),
    )
    result_df = walk(stored(spark, "node parent", make_chain_edges(0, 3000)))
    assert result_df.select(result_df.columns[1]).distinct().count() == 1
    assert len(calls) < 30


def test_diamond_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, materialize = [], hierarchy.materialize
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df, label: calls.append(label) or materialize(df, label),
    )
    edges = [
        (base + child, base + parent)
        for base in range(0, 3000, 3)
        for child, parent in [(1, 0), (2, 0), (3, 1), (3, 2)]
    ]
    roots_df = hierarchy.find_tops(stored(spark, "node parent", edges))
    assert collect_row_counts(roots_df) == Counter(
        (node, 0, 2 * (node // 3) + (node % 3 > 0)) for node in range(1, 3001)
    )
    assert len(calls) < 30
