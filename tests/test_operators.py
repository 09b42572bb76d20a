"""Tests for operators against pure-Python references, using groups too large for one task."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise, permutations
from random import Random

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split

from edgeloom.graph.views import friend_arcs
from edgeloom.layouts.adjacency import adjacency_segments
from edgeloom.layouts.compressed_rows import write_compressed_rows
from edgeloom.operators import edges as reshape
from edgeloom.operators import ranges
from edgeloom.operators.components import component_labels
from edgeloom.operators.cooccurrence import generate_hub_candidates, top_partners
from edgeloom.operators.joins import BROADCAST_BYTES_SETTING, lookup_join, skew_join
from edgeloom.operators.numbering import add_running_totals
from edgeloom.operators.properties import collect_properties
from edgeloom.operators.ranges import RANGE_NO, RangeBoundaries, Sample
from edgeloom.operators.skew import split_hot_keys
from edgeloom.runtime.scratch import checkpoint
from edgeloom.runtime.session import ROWS_PER_TASK_SETTING, session_settings
from tests.support import (
    build_adjacency,
    assert_rows,
    make_df,
    make_knows_df,
    get_physical_plan,
)

EDGES = [(2, 10, "a"), (10, 1, "b"), (1, 1, "c"), (2, 10, "a"), (None, 3, None)]
EDGE_SCHEMA = "src bigint, dst bigint, note string"


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def test_reverse_and_symmetrize(spark):
    edges = make_df(spark, EDGES, EDGE_SCHEMA)
    reversed_rows = [(b, a, note) for a, b, note in EDGES]
    assert_rows(reshape.reverse_edges(edges), reversed_rows)
    assert_rows(reshape.reverse_edges(reshape.reverse_edges(edges)), EDGES)
    assert_rows(reshape.symmetrize_edges(edges), EDGES + reversed_rows)


@pytest.mark.parametrize(
    ("index", "order", "keys"),
    [
        (reshape.forward_index, "text", [None, 1, 10, 2, 2]),
        (reshape.forward_index, "native", [None, 1, 2, 2, 10]),
        (reshape.reverse_index, "text", [1, 1, 10, 10, 3]),
        (reshape.dual_index, "native", [None, 1, 1, 1, 2, 2, 3, 10, 10, 10]),
    ],
)
def test_index_sort_order(spark, index, order, keys):
    assert [
        row.src for row in index(make_df(spark, EDGES, EDGE_SCHEMA), order).collect()
    ] == keys


@pytest.mark.parametrize(
    "index", [reshape.forward_index, reshape.reverse_index, reshape.dual_index]
)
def test_index_keeps_each_key_in_one_file(spark, tmp_path, index):
    edges = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 7, id % 41) src", "id % 37 dst", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        index(edges).write.parquet(str(tmp_path / "out"))
    tables = [
        parquet.read_table(file)
        for file in sorted((tmp_path / "out").glob("*.parquet"))
    ]
    keys = [key for table in tables for key, _ in groupby(table["src"].to_pylist())]
    assert len(tables) > 1 and keys == sorted(set(keys), key=str)


def test_sample_too_large_to_collect_is_downsampled(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(ranges, "_MAX_COLLECTED", 500)
    bounds = RangeBoundaries.from_sample(Sample.of(spark.range(3000)), ["id"]).cuts
    assert [bound for (bound,) in bounds[:14]] == pytest.approx(
        range(200, 3000, 200), rel=0.1
    )


def test_component_labels_of_chains_and_stars(spark, passes):
    chain = Random(5).sample(range(10_000), 300)
    star = range(20_000, 20_300)
    edges = [
        *pairwise(chain),
        *((star[-1], n) for n in star),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    expected = [
        (n, min(group)) for group in (chain, star, (-1, -2)) for n in sorted(group)[1:]
    ]
    assert_rows(component_labels(make_df(spark, edges, "a bigint, b bigint")), expected)
    iterations = len(passes) // 3
    assert iterations <= 2 * len(chain).bit_length()


def test_ranges_are_balanced_and_ordered_within_hot_key(spark, tiny_tasks):
    key_expr = "if(id % 3 = 0, 'hot', nullif(string(id % 50), '1')) AS k"
    df = spark.range(3000).selectExpr(key_expr, "id")
    bucketed_df = RangeBoundaries.from_sample(Sample.of(df), ["k", "id"]).assign(df)
    range_ids = [row[RANGE_NO] for row in bucketed_df.orderBy("k", "id").collect()]
    assert range_ids == sorted(range_ids) and max(Counter(range_ids).values()) <= 250


def test_filter_on_many_ranges_keeps_plan_small(spark):
    df = spark.range(10_000)
    bucketed_df = RangeBoundaries(
        df.schema, [(n,) for n in range(2, 10_000, 2)]
    ).assign(df)
    filtered_df = bucketed_df.filter(col(RANGE_NO) == 1234)
    assert_rows(filtered_df, [(2468, 1234), (2469, 1234)])
    assert get_final_plan(filtered_df).count("CASE WHEN") < 30


@pytest.mark.parametrize("group", [["k"], []])
def test_running_totals(spark, tiny_tasks, group):
    rng, totals, expected = Random(2), Counter(), []
    for position in range(1200):
        key = rng.choice(["hot", "hot", None, str(rng.randrange(40))])
        amount = rng.randrange(9)
        totals[key if group else ""] += amount
        expected.append((key, position, amount, totals[key if group else ""]))
    df = make_df(
        spark,
        [row[:3] for row in rng.sample(expected, 1200)],
        "k string, at int, n int",
    )
    assert_rows(add_running_totals(df, group, ["at"], {"total": col("n")}), expected)


def test_split_hot_keys_isolates_all_hot_key_rows(spark, tiny_tasks):
    regular_rows = [(n,) for n in range(20)] * 2
    hot_rows = [(None,), (77,)] * 40
    splits = split_hot_keys(make_df(spark, regular_rows + hot_rows, "k int"), ["k"])
    assert_rows(splits[0], regular_rows)
    assert_rows(splits[1], hot_rows)
    assert split_hot_keys(make_df(spark, regular_rows, "k int"), ["k"])[1] is None


@pytest.mark.parametrize("distinct", [False, True])
def test_collect_properties_preserves_order_in_long_lists(spark, tiny_tasks, distinct):
    rng = Random(3)
    rows = [
        (rng.choice([1, 1, n]), rng.choice("ab"), n % 9, rng.randrange(30))
        for n in range(900)
    ]
    expected = defaultdict(list)
    for vertex, name, _, value in sorted(rows):
        if not (distinct and value in expected[vertex, name]):
            expected[vertex, name].append(value)
    properties_df = make_df(spark, rows, "id int, property string, ord int, val int")
    assert_rows(
        collect_properties(properties_df, "id", ["a", "b"], ["ord"], distinct=distinct),
        [
            (vertex, expected.get((vertex, "a")), expected.get((vertex, "b")))
            for vertex in dict(expected.keys())
        ],
    )


def test_adjacency_segments_for_hot_vertex(spark, tiny_tasks):
    edges = [("r", n % 300, 7) for n in range(500)] + [("r", 3, 7)] * 90
    edges += [("r", 7, 7), ("s", 1, 7)]
    adjacency = defaultdict(list)
    for relation, src, dst in edges:
        adjacency[relation, "out", src].append(dst)
        adjacency[relation, "in", dst].append(src)
    assert_rows(
        adjacency_segments(make_df(spark, [*edges, ("r", None, 7)], "plain_edges"), 7),
        [
            (*vertex, start // 7, sorted(neighbors)[start : start + 7])
            for vertex, neighbors in adjacency.items()
            for start in range(0, len(neighbors), 7)
        ],
    )


def test_adjacency_segments_preserve_duplicates_self_loops_and_null_relations(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    edges = [
        ("r", 1, max_id),
        ("r", 1, min_id),
        ("r", 1, min_id),
        (None, 2, 2),
        ("r", 3, None),
    ]
    assert_rows(
        adjacency_segments(make_df(spark, edges, "plain_edges"), 2),
        [
            ("r", "out", 1, 0, [min_id, min_id]),
            ("r", "out", 1, 1, [max_id]),
            ("r", "in", min_id, 0, [1, 1]),
            ("r", "in", max_id, 0, [1]),
            (None, "out", 2, 0, [2]),
            (None, "in", 2, 0, [2]),
        ],
    )


def test_csr_offsets_match_written_edges(spark, tmp_path, tiny_tasks):
    edges = [("r", 7 if n % 2 else n % 50, n) for n in range(900)] + [
        ("q", 1, 1),
        ("r", None, 1),
    ]
    offsets = write_compressed_rows(
        make_df(spark, edges, "plain_edges"), tmp_path
    ).collect()
    assert sum(row.degree for row in offsets) == 901
    for relation, src, first_edge, degree in offsets:
        files = sorted((tmp_path / "edges" / relation).glob("*.parquet"))
        assert parquet.read_table(files)["src"].slice(
            first_edge, degree
        ).unique().tolist() == [src]


@pytest.mark.parametrize(
    "hub_size", [1000, 25, 3], ids=["no hubs", "few hubs", "200 hubs"]
)
def test_top_partners_are_exact(spark, tiny_tasks, hub_size):
    rng = Random(4)
    people = [-(2**63), 2**63 - 1, *range(-5, 85)]
    sizes = [70, 50, 30, *(rng.randrange(1, 8) for _ in range(400))]
    groups = [rng.sample(people, size) for size in sizes] + [
        [100 + n] for n in range(20)
    ]
    groups[0] += range(100, 120)
    excluded = {(100, other) for other in people[:60]} | {(n, n + 1) for n in range(80)}

    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    ranking = defaultdict(list)
    for member, partner in sorted(
        pair_counts.keys() - excluded, key=lambda p: (-pair_counts[p], p)
    ):
        ranking[member].append((partner, pair_counts[member, partner]))
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 1500}):
        result_df = top_partners(
            make_df(spark, memberships, "group int, member bigint"),
            4,
            make_df(spark, excluded, "member bigint, partner bigint"),
            hub_size,
        )
    expected = [
        (m, n, *entry)
        for m in ranking
        for n, entry in enumerate(ranking[m][:4], start=1)
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("circle", "hub_size", "task_rows"),
    [(30, 1000, 10**6), (30, 1000, 3000), (30, 100, 3000), (4, 100, 500)],
    ids=["long lists", "a busy person", "a busy hub", "short lists"],
)
def test_top_partners_excludes_own_groups(
    spark, tiny_tasks, circle, hub_size, task_rows
):
    rng = Random(6)
    people = [-(2**63), 2**63 - 1, *range(-8, 170)]
    pairs = [
        (people[a], people[b])
        for a, b in permutations(range(len(people)), 2)
        if rng.random() < (0.5 if a // circle == b // circle else 0.003)
    ]
    pairs += [(1000, person) for person in people[:160]] + [(2000, 2001), (2002, 5)]
    pairs += [*pairs[:50], (None, 3), (3, None), (None, None), (4, 4)]

    adjacency, expected = build_adjacency(pairs), []
    for person, friends in adjacency.items():
        mutual_counts = Counter(
            other
            for friend in friends
            for other in adjacency[friend] - friends - {person}
        )
        top_k = sorted(mutual_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
            :5
        ]
        expected += [
            (person, rank_no, *entry) for rank_no, entry in enumerate(top_k, start=1)
        ]
    arcs = checkpoint(friend_arcs(make_knows_df(spark, pairs))).toDF("group", "member")
    with session_settings(spark, {ROWS_PER_TASK_SETTING: task_rows}):
        result_df = top_partners(arcs, 5, hub_size=hub_size, exclude_own_groups=True)
    assert_rows(result_df, expected)


def test_candidate_count_stays_bounded_with_many_hubs(spark):
    member_hubs = {
        n: sorted({1 + n % 200, 1 + n % (200 if n % 7 else 199)}) for n in range(60_000)
    }
    rows = [
        (hub, n, " ".join(map(str, hubs)))
        for n, hubs in member_hubs.items()
        for hub in hubs
    ]
    hub_members_df = make_df(
        spark, rows, "hub_no int, member bigint, own_hubs string"
    ).withColumns(
        {"own_hubs": split("own_hubs", " ").cast("array<int>"), "appeal": lit(1.0)}
    )
    candidate_count = (
        generate_hub_candidates(hub_members_df, None, 10)
        .agg(F.sum(F.size("partners")))
        .first()[0]
    )
    # Fully enumerating a hub would generate over 300 candidates per member.
    assert candidate_count <= 20 * len(rows)


@pytest.mark.parametrize("hub_size", [1000, 3], ids=["listed", "hubs"])
def test_weight_promotes_partner_from_any_rank(spark, hub_size):
    memberships = [(group, n) for group in (1, 2) for n in range(60)] + [(1, 60)]
    weights = [(n, {60: 3.0, 59: 1.2}.get(n, 1.0)) for n in range(61)]
    result_df = top_partners(
        make_df(spark, memberships, "group int, member bigint"),
        3,
        hub_size=hub_size,
        appeals=make_df(spark, weights, "member bigint, appeal double"),
    )
    assert_rows(
        result_df.filter("member = 0"), [(0, 1, 60, 1), (0, 2, 59, 2), (0, 3, 1, 2)]
    )


def test_high_degree_member_is_aggregated_across_tasks(spark, tiny_tasks):
    memberships = [(n, member) for n in range(300) for member in (0, 1 + n % 70)]
    result_df = top_partners(make_df(spark, memberships, "group int, member bigint"), 2)
    other_rows = [(member, 1, 0, 5 if member <= 20 else 4) for member in range(1, 71)]
    assert_rows(result_df, [(0, 1, 1, 5), (0, 2, 2, 5), *other_rows])


@pytest.mark.parametrize(
    "value", ["repeat('x', 100)", "array(struct(sequence(1, 12)))"]
)
def test_lookup_join_broadcasts_only_within_size_limit(spark, value):
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", f"{value} AS value")
    for limit, is_broadcast in ((10_000, True), (1000, False)):
        settings = {
            BROADCAST_BYTES_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with session_settings(spark, settings):
            assert (
                "Broadcast" in get_final_plan(lookup_join(df, lookup_df, "id"))
            ) == is_broadcast


def test_skew_join_splits_partitions_when_joining_an_aggregate(spark):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, id, 7) AS k", "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with session_settings(spark, settings):
        assert "skew=true" in get_final_plan(
            skew_join(df, df.groupBy("k").count(), "k")
        )
