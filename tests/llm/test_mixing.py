"""Test source mixing against hand-computed budgets and a sort-based reference sampler."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import array, lit, split, xxhash64

from edgeloom.llm.mixing import UNKNOWN, Level, Recipe, allocate_budgets, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import make_df, get_physical_plan

MIXTURE_LEVELS = (Level("lang", {"en": 3, "xx": 0}), Level("source", {"de/b": 3}))
AVAILABLE_BY_GROUP = {
    "en/a": 100,
    "en/b": 5000,
    "en/c": 5000,
    "de/a": 900,
    "de/b": 900,
    "xx/a": 50,
    "fr/a": 0,
}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (400, 1, [100, 100, 100, 25, 75]),
        (2000, 1, [100, 700, 700, 125, 375]),
        (2000, 3, [300, 600, 600, 125, 375]),
        (6000, 1, [100, 2200, 2200, 600, 900]),
        (10_001, 1, [100, 4051, 4050, 900, 900]),
        (99_999, 1, [100, 5000, 5000, 900, 900]),
    ],
    ids=[
        "weights",
        "siblings first",
        "epochs",
        "both families",
        "ancestors",
        "drained",
    ],
)
def test_allocate_budgets(spark, total, epochs, expected):
    token_counts = make_df(
        spark, AVAILABLE_BY_GROUP.items(), "path string, n_tokens bigint"
    )
    leaves = token_counts.withColumn("path", split("path", "/"))
    actual = allocate_budgets(
        leaves, Recipe(MIXTURE_LEVELS, total, max_epochs=epochs)
    ).collect()
    assert {"/".join(row.path): row.budget for row in actual} == dict(
        zip(AVAILABLE_BY_GROUP, [*expected, 0, 0])
    )


def test_each_leaf_samples_shortest_prefix_meeting_its_budget(spark, tiny_tasks):
    rng = Random(1)
    rows = [
        (
            n,
            generate_text(n, rng.randrange(30)),
            rng.choice(["en", "de", None]),
            rng.choice("aaaaaab"),
        )
        for n in range(600)
    ]
    rows += [(700 + n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        rows[3],
        (None, "no id", "de", "a"),
        (800, generate_text(0, 3000), "en", "a"),
    ]
    rows += [(801, "never drawn", "xx", "a")]
    docs = documents(spark, rows)
    recipe = Recipe(MIXTURE_LEVELS, corpus_share=0.9, max_epochs=3, seed=5)
    mixture = mix_sources(docs.withColumn("EPOCH", lit("replaced")), recipe)
    budgets = {tuple(row.path): row.budget for row in mixture.budgets.collect()}
    assert sum(budgets.values()) == int(
        0.9 * sum(len(split_words(row[1])) for row in rows)
    )

    rows_by_leaf, expected = defaultdict(list), []
    sort_keys = array(*(xxhash64(lit(5), lit(epoch), "doc_id") for epoch in range(3)))
    for row in docs.withColumn("turns", sort_keys).collect():
        rows_by_leaf[row.lang or UNKNOWN, row.source or UNKNOWN].append(row)
    for path, leaf_rows in rows_by_leaf.items():
        remaining = budgets[path]
        for epoch in range(3):
            is_full_epoch = remaining >= sum(
                len(split_words(row.text)) for row in leaf_rows
            )
            last_key = None
            for row in sorted(leaf_rows, key=lambda row: row.turns[epoch]):
                if is_full_epoch or remaining > 0 or row.turns[epoch] == last_key:
                    remaining = remaining - len(split_words(row.text))
                    last_key = row.turns[epoch]
                    expected.append((row.doc_id, row.text, epoch))
    assert collect(mixture.documents, "doc_id", "text", "epoch") == sort_rows(expected)
    assert Counter(epoch for _, _, epoch in expected).keys() == {0, 1, 2}


def test_handles_empty_input_and_avoids_shuffling_text(spark):
    sampled = mix_sources(documents(spark, []), Recipe(MIXTURE_LEVELS, 10)).documents
    assert collect(sampled, "epoch") == []
    sampled = mix_sources(
        documents(spark, [(1, "a b", "en", "a")]), Recipe(MIXTURE_LEVELS, 1)
    ).documents
    assert collect(sampled, "doc_id", "epoch") == [(1, 0)]
    assert "hashpartitioning" not in get_physical_plan(
        sampled
    ) and "Python" not in get_physical_plan(sampled)


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="weights"):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError, match="epoch"):
        Recipe(MIXTURE_LEVELS, max_epochs=0)
