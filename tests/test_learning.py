"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice
from random import Random
from statistics import mean

import pytest

from edgeloom.catalog import MEMBERSHIP
from edgeloom.learning.friendships import FEATURES, predict_friendships
from edgeloom.queries import learning
from edgeloom.queries.learning import HELD_OUT_FROM
from edgeloom.queries.sql_views import WITH_GRAPH
from tests.support import assert_rows, make_df, fetch_sql_rows, write_tables

FRIENDSHIPS_SQL = """
SELECT person_id, other, min(created_at) FROM (
    SELECT unnest([src, dst]) AS person_id, unnest([dst, src]) AS other, created_at
    FROM knows_edges WHERE src <> dst AND created_at IS NOT NULL)
GROUP BY ALL"""
MEMBERSHIPS_SQL = f"""{WITH_GRAPH}
SELECT dst, src, min(created_at) FROM dated
WHERE relation = 'forum_hasMember_person' AND created_at IS NOT NULL GROUP BY ALL"""
RECOMMENDERS = {
    "friends": (learning.predict_friendships, FRIENDSHIPS_SQL),
    "forums": (learning.recommend_forums, MEMBERSHIPS_SQL),
}
EARLY = datetime(2022, 1, 1)
LATE = datetime(2023, 9, 1)


@pytest.fixture(scope="module", params=["circles", "sample"])
def data_dir(request, data_root, tmp_path_factory):
    """Provide sample tables or synthetic communities that mostly share forums and a country."""
    if request.param == "sample":
        return data_root / "sf0.01"
    rng, persons = Random(1), range(600)

    def sample_id(person: int, ids_per_community: int) -> int | None:
        community = person // 20 if rng.random() < 0.85 else rng.randrange(30)
        return (
            community * ids_per_community + rng.randrange(ids_per_community)
            if rng.random() < 0.97
            else None
        )

    def sample_timestamps() -> tuple[datetime | None, datetime]:
        return rng.choice([EARLY, EARLY, datetime(2023, 4, 1), LATE, LATE, None]), LATE

    tables = {
        "persons": [(person, *[None] * 6) for person in [*persons, 5, 1001]],
        "knows_edges": [
            (p, sample_id(p, 20), *sample_timestamps())
            for p in persons
            for _ in range(7)
        ],
        "dated_edges": [
            (MEMBERSHIP, sample_id(p, 8), p, *sample_timestamps())
            for p in persons
            for _ in range(6)
        ],
        "plain_edges": [
            ("person_isLocatedIn_place", p, sample_id(p, 1)) for p in persons
        ],
        "catalog_edges": [
            ("place_isPartOf_place", city, 100 + city % 6) for city in range(29)
        ],
        "person_languages": [
            (p, 1, rng.choice([None, "", f" L{p // 20 % 3}"])) for p in persons
        ],
    }
    return write_tables(tmp_path_factory.mktemp("circles"), tables)


def run_and_check_recommender(
    spark, data_dir, recommender: str
) -> tuple[set, set, set]:
    """Validate the rankings and return the recommended, popularity-baseline and held-out pairs."""
    query, sql = RECOMMENDERS[recommender]
    train_items, held_out = defaultdict(set), set()
    for person, item, first_seen_at in fetch_sql_rows(data_dir, sql):
        if first_seen_at < HELD_OUT_FROM:
            train_items[person].add(item)
        else:
            held_out.add((person, item))
    popularity = Counter(item for items in train_items.values() for item in items)
    ranked_items = sorted(popularity, key=lambda item: (-popularity[item], item))

    rankings, baseline = defaultdict(list), set()
    for person, *entry in sorted(query(spark, str(data_dir)).collect()):
        rankings[person].append(entry)
    for person, items in train_items.items():
        excluded = items | {person} if recommender == "friends" else items
        top_items = [
            *islice((item for item in ranked_items if item not in excluded), 10)
        ]
        baseline |= {(person, item) for item in top_items}
        entries = rankings[person]
        assert [rank_no for rank_no, _, _ in entries] == [*range(1, len(top_items) + 1)]
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert len(
            {item for _, item, _ in entries if item in popularity} - excluded
        ) == len(top_items)
        assert all(math.isfinite(score) for _, _, score in entries)
    assert rankings.keys() == train_items.keys()
    return (
        {(p, entry[1]) for p, entries in rankings.items() for entry in entries},
        baseline,
        held_out,
    )


@pytest.mark.parametrize(("what", "factor"), [("friends", 2), ("forums", 1.5)])
def test_recommendations_beat_popularity_baseline(spark, data_dir, what, factor):
    recommended, baseline, held_out = run_and_check_recommender(spark, data_dir, what)
    assert len(recommended & held_out) >= factor * len(baseline & held_out) > 0


@pytest.mark.parametrize("what", RECOMMENDERS)
def test_recommendations_are_complete_and_ignore_held_out_edges(
    spark, tmp_path_factory, what
):
    base_edges = [(n, n + 1, EARLY) for n in range(0, 30, 2)] + [
        (0, n, EARLY) for n in range(24)
    ]
    base_edges += [(1, None, EARLY), (40, 41, None), (0, 1, LATE)]
    held_out_edges = [(n, n * 7 % 50, LATE) for n in range(50)]
    results = []
    for edges in (base_edges, base_edges + held_out_edges):
        tables = {
            "knows_edges": [(*edge, LATE) for edge in edges],
            "dated_edges": [(MEMBERSHIP, b, a, ts, LATE) for a, b, ts in edges],
        }
        data_dir = write_tables(tmp_path_factory.mktemp("data"), tables)
        results.append(run_and_check_recommender(spark, data_dir, what))
    assert results[0][0] == results[1][0]


def test_country_predictions_beat_majority_class_baseline(spark, data_dir):
    labels = dict(
        fetch_sql_rows(
            data_dir, f"{WITH_GRAPH} SELECT person_id, country_id FROM homes"
        )
    )
    train_counts = Counter(
        label for person, label in labels.items() if label is not None and person % 5
    )
    persons = [
        person
        for (person,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT person_id FROM persons"
        )
    ]

    rows = learning.infer_home_country(spark, str(data_dir)).collect()
    expected = [
        (p, labels.get(p))
        for p in sorted(persons)
        if labels.get(p) is None or p % 5 == 0
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert {row.predicted_country_id for row in rows} <= train_counts.keys()
    eval_pairs = [row[1:] for row in rows if row.actual_country_id is not None]
    ((majority_class, _),) = train_counts.most_common(1)
    baseline = mean(actual == majority_class for actual, _ in eval_pairs)
    assert (
        mean(actual == predicted for actual, predicted in eval_pairs) >= baseline + 0.15
    )


def test_held_out_countries_do_not_leak_into_predictions(spark, tmp_path):
    city_by_person = {1: 100, 2: 100, 5: 200, 10: 200, -15: 200}
    tables = {
        "persons": [(person, *[None] * 6) for person in [*city_by_person, 3, 3]],
        "plain_edges": [
            ("person_isLocatedIn_place", *pair) for pair in city_by_person.items()
        ],
        "catalog_edges": [
            ("place_isPartOf_place", 100, 1),
            ("place_isPartOf_place", 200, 2),
        ],
        "knows_edges": [
            (a, b, None, LATE) for a, b in [(1, 2), (5, 10), (10, -15), (3, 5)]
        ],
    }
    result_df = learning.infer_home_country(spark, str(write_tables(tmp_path, tables)))
    assert_rows(result_df, [(3, None, 1), (5, 2, 1), (10, 2, 1), (-15, 2, 1)])


def test_top_scoring_candidate_outranks_many_with_more_mutual_friends(spark, tmp_path):
    pairs = [(hub, n) for hub in (1, 2) for n in [0, *range(10, 70)]]
    pairs += [(1, 99), *((99, n) for n in range(100, 130))]
    weights = dict.fromkeys(["intercept", *FEATURES], 0.0) | {
        "mutual": 1.0,
        "their_friends": 1.0,
    }
    spark.createDataFrame([weights]).write.parquet(str(tmp_path / "model"))
    edges = make_df(spark, [(*pair, EARLY, LATE) for pair in pairs], "knows_edges")
    result_df = predict_friendships(edges, HELD_OUT_FROM, tmp_path / "model", k=2)
    assert_rows(
        result_df.filter("person_id = 0").select("rank_no", "candidate_id"),
        [(1, 99), (2, 10)],
    )


def test_recommends_best_new_forum_when_many_are_already_joined(spark, tmp_path):
    memberships = [(forum, person) for forum in range(70) for person in range(4)] + [
        (70, 1),
        (70, 2),
    ]
    memberships += [(71, person) for person in range(10, 30)]
    tables = {"dated_edges": [(MEMBERSHIP, *pair, EARLY, LATE) for pair in memberships]}
    result_df = learning.recommend_forums(spark, str(write_tables(tmp_path, tables)))
    assert_rows(
        result_df.filter("person_id = 0").select("rank_no", "forum_id"),
        [(1, 70), (2, 71)],
    )
