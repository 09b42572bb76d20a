"""Test graph algorithms against pure Python on hubs, long chains and disconnected components."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from statistics import mean

import numpy as np
import pytest

from edgeloom.graph import cohesion, paths, reach
from edgeloom.graph.partitioning import balanced_partition
from edgeloom.learning.embeddings import person_embeddings
from tests.support import (
    build_adjacency,
    assert_rows,
    make_df,
    compute_hop_distances,
    make_knows_df,
)

NULL_AND_SELF_LOOP_EDGES = [
    (None, 1),
    (2, None),
    (None, None),
    (3, 3),
    (999_999, 999_999),
]


def generate_community_edges(
    num_communities: int, size: int, seed: int = 1
) -> list[tuple]:
    """Generate sparsely interconnected communities, with membership given by ``id // size``."""
    rng = Random(seed)
    vertices = range(num_communities * size)
    internal_edges = [
        (v, v - v % size + rng.randrange(size)) for v in vertices for _ in range(4)
    ]
    return (
        internal_edges
        + [(v, rng.choice(vertices)) for v in vertices[::3]]
        + NULL_AND_SELF_LOOP_EDGES
    )


def generate_skewed_edges(chain_length: int = 25) -> list[tuple]:
    """Generate communities plus a hub that accounts for about a third of the edges.

    The graph also has a chain of unordered IDs and two disconnected components.
    """
    community_edges = generate_community_edges(6, 20)
    chain_ids = Random(2).sample(range(1000, 2000), chain_length)
    hub_edges = [(-7, n) for n in range(0, 120, 2)] + [
        (n, -7) for n in range(3000, 3200)
    ]
    disconnected_edges = [(2**63 - 1, -(2**63)), *combinations(range(500, 509), 2)]
    return [
        *community_edges,
        *hub_edges,
        *pairwise([5, *chain_ids]),
        *disconnected_edges,
    ]


def generate_edges_with_chains() -> list[tuple]:
    """Extend ``generate_skewed_edges`` with bridging, cyclic, branching and disconnected chains.

    The base graph's dangling chain has 600 edges.
    """
    bridge = [7, *range(4000, 4100), 500]
    cycle = [9, *range(5000, 5050), 9]
    cycle_with_tail = [*range(6000, 6040), 6000, *range(6100, 6120)]
    comb_edges = [
        *pairwise([2, *range(7000, 7100)]),
        *((n, n + 100) for n in range(7000, 7100)),
    ]
    tree_edges = [(8000 + n, 8000 + n // 2) for n in range(2, 8)]
    return [
        *generate_skewed_edges(600),
        *pairwise(bridge),
        *pairwise(cycle),
        *pairwise(cycle_with_tail),
        *comb_edges,
        *tree_edges,
    ]


def test_hop_distances_along_long_chains(spark, tiny_tasks, passes):
    edges = generate_edges_with_chains()
    adjacency = build_adjacency(edges)
    hops = compute_hop_distances(adjacency, 7150)

    def get_predecessor(vertex: int) -> int | None:
        predecessors = [
            v for v in adjacency[vertex] if vertex in hops and hops[v] < hops[vertex]
        ]
        return min(predecessors, default=None)

    actual_df = paths.hop_distances(make_knows_df(spark, edges), start=7150)
    assert_rows(
        actual_df,
        [(vertex, hops.get(vertex), get_predecessor(vertex)) for vertex in adjacency],
    )
    assert len(passes) <= 60


def test_shortest_distances_with_asymmetric_weights(spark, tiny_tasks):
    rng = Random(3)
    adjacency = build_adjacency(generate_skewed_edges())
    weighted_edges = [
        (src, dst, rng.choice([0.125, 0.5, 3.0]))
        for src in adjacency
        for dst in adjacency[src]
    ]
    distances, previous_distances = {-7: 0.0}, None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for src, dst, cost in weighted_edges:
            if src in distances:
                distances[dst] = min(
                    distances.get(dst, math.inf), distances[src] + cost
                )
    edges_df = make_df(spark, weighted_edges, "src bigint, dst bigint, cost double")
    assert_rows(paths.shortest_distances(edges_df, None), distances.items())


def test_core_numbers(spark, tiny_tasks, passes):
    edges = generate_edges_with_chains()
    adjacency = build_adjacency(edges)
    remaining = build_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(remaining[v]))
        k = cores[vertex] = max(k, len(remaining[vertex]))
        for neighbour in remaining.pop(vertex):
            remaining[neighbour].remove(vertex)
    actual_df = cohesion.core_numbers(make_knows_df(spark, edges))
    assert_rows(
        actual_df,
        [(vertex, len(adjacency[vertex]), cores[vertex]) for vertex in adjacency],
    )
    assert len(passes) <= 60


def compute_exact_betweenness(adjacency: dict[int, set[int]]) -> dict[int, float]:
    betweenness = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops, path_counts, dependency = (
            compute_hop_distances(adjacency, source),
            Counter({source: 1}),
            Counter(),
        )
        dag_edges = [
            (src, dst)
            for src in hops
            for dst in adjacency[src]
            if hops[dst] > hops[src]
        ]
        for parent, child in dag_edges:
            path_counts[child] += path_counts[parent]
        for parent, child in reversed(dag_edges):
            dependency[parent] += (
                path_counts[parent] / path_counts[child] * (1 + dependency[child])
            )
        for vertex in hops.keys() - {source}:
            betweenness[vertex] += dependency[vertex] / 2
    return betweenness


@pytest.fixture(scope="module")
def brokered_graph():
    """Return the edges and exact betweenness of a community graph with skewed degrees."""
    rng = Random(5)
    edges = generate_community_edges(50, 20) + [
        (int(1000 * rng.random() ** 3), n) for n in range(1000)
    ]
    return edges, compute_exact_betweenness(build_adjacency(edges))


@pytest.fixture(scope="module")
def wide_graph():
    """Return an edge list and a histogram of hop distances for each vertex."""
    edges = [
        *generate_community_edges(80, 25),
        *((-1, n) for n in range(0, 2000, 7)),
        *pairwise(range(1999, 2020)),
    ]
    edges += [(n, n + 1) for n in range(5000, 5100, 2)]
    adjacency = build_adjacency(edges)
    return edges, {
        vertex: Counter(compute_hop_distances(adjacency, vertex).values())
        for vertex in adjacency
    }


def test_hop_reach(spark, wide_graph):
    edges, hop_histograms = wide_graph
    rows = reach.approx_hop_reach(make_knows_df(spark, edges)).collect()
    assert {r.person_id: r.friends for r in rows} == {
        v: histogram[1] for v, histogram in hop_histograms.items()
    }
    assert all(row.friends <= row.within_two <= row.within_three for row in rows)
    for column, hops in (("within_two", 2), ("within_three", 3)):
        exact = [
            sum(hop_histograms[row.person_id][n + 1] for n in range(hops))
            for row in rows
        ]
        errors = [
            abs(r[column] - n) / n * (abs(r[column] - n) > 2)
            for r, n in zip(rows, exact)
        ]
        assert max(errors) <= 0.5 and mean(error <= 0.15 for error in errors) >= 0.95


def test_hop_plot(spark, wide_graph):
    edges, hop_histograms = wide_graph
    pairs_by_distance = sum(hop_histograms.values(), Counter())
    exact = [
        sum(pairs_by_distance[n + 1] for n in range(hops)) for hops in range(1, 11)
    ]
    estimated = [
        row.pairs
        for row in sorted(reach.approx_hop_plot(make_knows_df(spark, edges)).collect())
    ]
    assert estimated == pytest.approx(exact, rel=0.05)
    assert estimated[0] == exact[0] and estimated == sorted(estimated)


@pytest.mark.parametrize("hub", [False, True], ids=["circles", "circles around a hub"])
def test_balanced_partition(spark, tmp_path, hub):
    edges = generate_community_edges(40, 25) + (
        [(-1, n) for n in range(1000)] if hub else []
    )
    adjacency = build_adjacency(edges)
    partition_ids = dict(
        balanced_partition(make_knows_df(spark, edges), tmp_path).collect()
    )

    assert partition_ids.keys() == adjacency.keys() and set(
        partition_ids.values()
    ) <= set(range(16))
    assert max(Counter(partition_ids.values()).values()) <= math.ceil(
        1.1 * len(partition_ids) / 16
    )
    directed_edges = [(src, dst) for src in adjacency for dst in adjacency[src]]
    cut_size = sum(
        partition_ids[src] != partition_ids[dst] for src, dst in directed_edges
    )
    assert cut_size <= 0.5 * sum(src % 16 != dst % 16 for src, dst in directed_edges)
    written_df = spark.read.parquet(str(tmp_path / "friendships"))
    assert_rows(
        written_df, [(src, dst, partition_ids[src]) for src, dst in directed_edges]
    )


def test_embeddings_cluster_by_community(spark):
    edges = generate_community_edges(20, 20) + [(-1, n) for n in range(400)]
    embeddings = dict(person_embeddings(make_knows_df(spark, edges)).collect())
    assert embeddings.keys() == build_adjacency(edges).keys()
    matrix = np.array([embeddings[vertex] for vertex in range(400)])
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_neighbours = (matrix @ matrix.T - 2 * np.eye(400)).argmax(axis=1)
    assert np.mean(nearest_neighbours // 20 == np.arange(400) // 20) > 0.95
