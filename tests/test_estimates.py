"""Test that estimates and samples match exact results within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from edgeloom.analytics import estimates
from edgeloom.analytics.similarity import similar_interests
from edgeloom.layouts.subsets import sample_subgraph
from edgeloom.runtime.session import ROWS_PER_TASK_SETTING, session_settings
from tests.support import build_adjacency, assert_rows, make_df, make_knows_df

TAGS = "post_hasTag_tag"
TYPES = "tag_hasType_tagclass"


@pytest.fixture(scope="module")
def skewed_edges() -> list[tuple[str, int, int]]:
    """Return sorted edges that exceed any sample or sketch capacity, plus a one-edge relation."""
    rng = Random(1)
    targets = [7] * 150_000 + [
        int(rng.paretovariate(0.3)) % 10**9 for _ in range(300_000)
    ]
    return [(TAGS, n // 3, dst) for n, dst in enumerate(sorted(targets))] + [
        (TYPES, 1, 2)
    ]


@pytest.fixture(scope="module")
def skewed_lines(spark, skewed_edges):
    lines = [
        (f"{name}_{n % 3}.csv", n, f"{src}|{dst}")
        for n, (name, src, dst) in enumerate(skewed_edges)
    ]
    ignored_lines = [
        (f"{TYPES}.csv", 1, "Tag.id|TagClass.id"),
        (f"{TYPES}.csv", 2, "5"),
        ("x", 1, "1|2"),
    ]
    return make_df(spark, lines + ignored_lines, "edge_lines")


def test_split_points(skewed_lines, skewed_edges):
    rows = sorted(estimates.estimate_index_split_points(skewed_lines).collect())
    assert [row[:2] for row in rows] == [
        (name, n) for name in (TAGS, TYPES) for n in range(1, 16)
    ]
    for name in (TAGS, TYPES):
        keys = sorted(str(dst) for relation, _, dst in skewed_edges if relation == name)
        for _, split_no, key, edge_count in (
            row for row in rows if row.relation == name
        ):
            lower_rank = bisect_left(keys, key)
            upper_rank = bisect_right(keys, key)
            assert edge_count == len(keys) and lower_rank < upper_rank
            assert lower_rank <= (split_no / 16 + 0.005) * edge_count + 1
            assert upper_rank >= (split_no / 16 - 0.005) * edge_count - 1


def test_distinct_endpoints(skewed_lines, skewed_edges):
    sketches_df = estimates.build_shard_sketches(skewed_lines)
    tags_row, types_row = sorted(
        estimates.estimate_distinct_endpoints(sketches_df).collect()
    )
    _, sources, targets = zip(*skewed_edges[:-1], strict=True)
    assert tags_row.edges == len(sources)
    assert tags_row.sources == pytest.approx(len(set(sources)), rel=0.03)
    assert tags_row.targets == pytest.approx(len(set(targets)), rel=0.03)
    assert types_row == (TYPES, 1, 1, 1)


def test_heavy_hitter_targets(spark, skewed_edges):
    edges_df = make_df(
        spark, [*skewed_edges, (TAGS, None, 1), (TAGS, 1, None)], "plain_edges"
    )
    heavy_hitters = {
        row[:2]: row for row in estimates.find_heavy_hitter_targets(edges_df).collect()
    }
    relation_sizes = Counter(name for name, _, _ in skewed_edges)
    exact_counts = Counter((name, dst) for name, _, dst in skewed_edges)
    assert heavy_hitters.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.01 * relation_sizes[key[0]]
    }
    for key, row in heavy_hitters.items():
        assert row.relation_edges == relation_sizes[row.relation]
        assert (
            abs(row.edges - exact_counts[key])
            <= 0.005 * row.relation_edges
            <= exact_counts[key]
        )


@pytest.mark.parametrize(("tenths", "least"), [(6, 5), (3, 1)])
def test_similar_interests(spark, tiny_tasks, tenths, least):
    rng = Random(2)
    interests = dict.fromkeys(range(-30, 0), {0, 1, 2, 3, 4})
    for size in [3, 4, 5, 5, 6, 7, 8, 9, 12, 20, 22, 60, 64]:
        base_tags = {0, *rng.sample(range(1, 400), size - 1)}
        for _ in range(10):
            sampled_tags = rng.sample(
                sorted(base_tags), size - rng.randrange(size // 3 + 1)
            )
            interests[len(interests)] = {
                *sampled_tags,
                *rng.sample(range(400), rng.randrange(size // 2)),
            }
    expected = [
        (a, b, len(tags_a & tags_b), len(tags_a & tags_b) / len(tags_a | tags_b))
        for (a, tags_a), (b, tags_b) in combinations(interests.items(), 2)
        if min(len(tags_a), len(tags_b)) >= least
        and 10 * len(tags_a & tags_b) >= tenths * len(tags_a | tags_b)
    ]
    pairs = [(person, tag) for person, tags in interests.items() for tag in tags]
    edges = [
        ("person_hasInterest_tag", *pair) for pair in [*pairs, *pairs[::5], (1, None)]
    ]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 2000}):
        actual_df = similar_interests(
            make_df(spark, edges, "plain_edges"), tenths / 10, least
        )
    assert_rows(actual_df, expected)


def test_subgraph_samples_are_consistent_and_nested(spark, tmp_path):
    rng = Random(3)
    ids = [n * 1024 for n in range(-1000, 1000)]
    edges = [
        (rng.choice(ids), rng.randrange(-1100, 1100) * 1024) for _ in range(20_000)
    ]
    edges += [(None, 0), *((n, n) for n in ids)]
    edges_df = make_knows_df(spark, edges)
    adjacency = build_adjacency(edges)

    def collect_sample(
        name: str, person_ids: list[int], fraction: float
    ) -> dict[int, list[int]]:
        persons_df = make_df(
            spark, [(person,) for person in person_ids], "person_id bigint"
        )
        return dict(
            sample_subgraph(persons_df, edges_df, tmp_path / name, fraction).collect()
        )

    sample = collect_sample("tenth", ids + ids, 0.1)
    assert abs(len(sample) - 200) <= 1.5 * math.sqrt(2000)
    assert sample == {
        person: sorted(adjacency[person] & sample.keys()) for person in sample
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/tenth/persons"), [(p,) for p in sample] * 2
    )
    assert sample.keys() < collect_sample("fifth", ids[::-1], 0.2).keys()
