"""Test MinHash collision probabilities, and near-duplicate clusters against all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm.dart_minhash import WeightedSets
from edgeloom.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import build_adjacency, assert_rows, compute_hop_distances


def bag_of(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def to_weighted_sets(*vectors: dict[int, float]) -> WeightedSets:
    entries = [
        (row, *entry) for row, vector in enumerate(vectors) for entry in vector.items()
    ]
    rows, elements, weights = map(np.array, zip(*entries))
    return WeightedSets(len(vectors), rows, elements.astype(np.uint64), weights)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 100, 2: 1}, {1: 80, 2: 1}),
        ({1: 0.3, 2: 2.5}, {1: 0.9, 2: 1.5, 3: 0.1}),
        (dict.fromkeys(range(30_000), 1), dict.fromkeys(range(3000, 30_000), 2)),
    ],
)
def test_minhash_collision_rate_matches_jaccard_similarity(a, b):
    sig_a, sig_b = to_weighted_sets(a, b).signatures(4000)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        jaccard(Counter(a), Counter(b)), abs=0.03
    )


def test_signature_depends_only_on_set_and_seed():
    vectors = [{n: 1 + n % 3, n + 1: 1} for n in range(200)]
    batch_sigs = to_weighted_sets(*vectors, {}).signatures(64)
    assert batch_sigs[:-1].all() and not batch_sigs[-1].any()
    assert all(
        (to_weighted_sets(v).signatures(64) == row).all()
        for v, row in zip(vectors, batch_sigs)
    )
    assert not (
        to_weighted_sets(*vectors).signatures(64, seed=1) == batch_sigs[:-1]
    ).any()


def test_exact_similarities():
    long_text = generate_text(1, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "la " * 50,
        "la " * 41,
        long_text,
        replace_words(long_text, 7, 900),
        f"{long_text} {long_text}",
    ]
    actual = WeightedSets.of_shingles(pa.array(texts), 5).similarities()
    for (i, a), (j, b) in combinations(enumerate(map(bag_of, texts)), 2):
        assert actual[i, j] == actual[j, i] == jaccard(a, b)


@pytest.mark.parametrize(
    "tile_bytes", [10**6, 5000], ids=["one tile each", "many tiles"]
)
def test_clusters_match_brute_force(spark, tiny_tasks, tile_bytes):
    rng = Random(1)
    variants = [generate_text("family", 100)]
    for n in range(90):
        variants.append(
            replace_words(
                rng.choice(variants), *rng.sample(range(100), 1 + n % 3), mark=n
            )
        )
    texts = variants + [
        f"{generate_text('header', 60)} {generate_text(n, 6 + n % 20)}"
        for n in range(50)
    ]
    texts += [generate_text(n % 20, 40) for n in range(30)] + [
        "la " * 54,
        "la " * 44,
        "la " * 30,
    ]
    rng.shuffle(texts)

    bags = enumerate(map(bag_of, texts))
    adjacency = build_adjacency(
        (i, j) for (i, a), (j, b) in combinations(bags, 2) if jaccard(a, b) >= 0.8
    )
    clusters = [
        compute_hop_distances(adjacency, n) if n in adjacency else [n]
        for n in range(len(texts))
    ]
    docs = documents(spark, enumerate(texts)).repartition(3)
    assert_rows(
        near_duplicate_classes(docs, Similarity(tile_bytes=tile_bytes)),
        [
            (n, min(members), len(members), n != min(members))
            for n, members in enumerate(clusters)
        ],
    )


def test_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 40_000)
    expected = [
        (1, None),
        (3, " "),
        (4, "Short text"),
        (6, long_text),
        (6, generate_text(2, 30)),
        (None, "no id"),
    ]
    duplicates = [
        (2, ""),
        (5, "short\nTEXT"),
        (7, replace_words(long_text, 39_000)),
        (None, long_text),
        *expected[2:4] * 2,
    ]
    deduplicated = drop_near_duplicates(documents(spark, duplicates + expected))
    assert collect(deduplicated, "doc_id", "text") == sort_rows(expected)


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
