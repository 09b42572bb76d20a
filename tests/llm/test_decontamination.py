"""Test the SimHash multi-index and decontamination against brute-force pair and window searches."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from edgeloom.llm.decontamination import (
    FULL_WEIGHT,
    MatchConfig,
    drop_contaminated,
    mark_contaminated,
)
from edgeloom.llm.simhash import MultiIndex, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    table,
)
from tests.support import assert_rows, make_df

TEMPLATE = generate_text("template", 30)
ITEMS = [
    (n, generate_text(f"item {n}", size)) for n, size in enumerate([14, 14, 37, 90])
]
ITEMS += [(10 + n, f"{TEMPLATE} {generate_text(f'question {n}', 6)}") for n in range(6)]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_simhash_is_weighted_bitwise_majority(spark):
    df = make_df(
        spark,
        [(0b0011, 2), (0b0110, 2), (-1, 3), (-4, 2)],
        "feature bigint, weight int",
    )
    assert df.agg(simhash("feature", "weight")).first()[0] == -1
    assert (
        df.filter("feature >= -1").agg(simhash("feature", "weight")).first()[0]
        == 0b0111
    )


@pytest.mark.parametrize("index", [MultiIndex(), MultiIndex(3, 4)])
def test_index_finds_each_pair_within_hamming_radius_once(spark, index):
    rng = Random(1)
    centres = [rng.getrandbits(64) for _ in range(8)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 19)) for n in range(400)
    ]
    probes = [rng.choice(centres) ^ mask for mask in flip_masks]
    left, right = (
        make_df(
            spark, enumerate(map(signed, values)), f"{name} int, fingerprint bigint"
        )
        for name, values in (("probe", probes), ("centre", centres))
    )
    pairs = [
        (p, c, (a ^ b).bit_count())
        for p, a in enumerate(probes)
        for c, b in enumerate(centres)
    ]
    assert_rows(
        index.join(left, right, []), [pair for pair in pairs if pair[2] <= index.radius]
    )


def reference_best_match(text: str) -> tuple:
    def extract_shingles(text: str) -> list[tuple]:
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]

    def total_weight(bag: Counter) -> int:
        return sum(
            n * math.ceil(FULL_WEIGHT / (item_freq[term] or 1))
            for term, n in bag.items()
        )

    items = {item_id: Counter(extract_shingles(item)) for item_id, item in ITEMS}
    item_freq = Counter(s for bag in items.values() for s in bag)
    shingles = extract_shingles(text)
    matches = []
    for item_id, bag in items.items():
        for start in range(max(len(shingles) - bag.total(), 0) + 1):
            window = Counter(shingles[start : start + bag.total()])
            if (
                similarity := total_weight(window & bag) / total_weight(window | bag)
            ) >= 0.8:
                matches.append((-similarity, item_id, start))
    if not matches:
        return 0, None, None, None
    similarity, item_id, start = min(matches)
    return len({match[1] for match in matches}), item_id, -similarity, start


def test_window_pruning_matches_brute_force(spark, tiny_tasks):
    rng, texts = Random(2), [
        ITEMS[2][1].rsplit(" ", 3)[0],
        f"{ITEMS[0][1]} {ITEMS[1][1]} " * 2,
    ]
    for n in range(70):
        item = replace_words(rng.choice(ITEMS)[1], *rng.sample(range(90), n % 4))
        texts.append(f"{generate_text(n, n % 30)} {item} {generate_text(-n, n % 7)}")
    texts += [
        f"so {replace_words(ITEMS[3][1], position)} on" for position in (0, 3, 50, 88)
    ]
    texts.append(f"{TEMPLATE} {generate_text('another question', 6)}")
    exhaustive_config = MatchConfig(index=MultiIndex(radius=64, n_blocks=32))
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, "benchmark", ITEMS)
    marked = mark_contaminated(docs, benchmark, exhaustive_config)
    actual = collect(marked, "doc_id", "n_items", "item_id", "similarity", "start_word")
    assert actual == [(n, *reference_best_match(text)) for n, text in enumerate(texts)]
    assert actual[-1][1] == 0 and sum(0.8 <= (row[3] or 0) < 1 for row in actual) >= 5


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    contaminated = [
        (20, f"{generate_text(1, 30_000)} {ITEMS[2][1]}"),
        (21, f"«{ITEMS[0][1].upper().replace(' ', ',\n')}»"),
        (22, f"before {replace_words(ITEMS[3][1], 45)} after"),
        (23, "Too short!"),
        *[(None, generate_text("no id", 20))] * 2,
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(2, 50)),
        (None, "it is too short to be evidence"),
    ]
    edge_case_items = [
        (30, None),
        (31, ""),
        (32, "too short"),
        (None, generate_text("no id", 20)),
        *ITEMS,
    ]
    docs = documents(spark, contaminated + clean).withColumn(
        "Similarity", lit("replaced")
    )
    benchmark = table(spark, "benchmark", ITEMS + edge_case_items).withColumn(
        "size", lit("extra")
    )
    actual = collect(
        mark_contaminated(docs, benchmark), "doc_id", "text", "contaminated", "n_items"
    )
    assert actual == sort_rows(
        [*((*r, True, 1) for r in contaminated), *((*r, False, 0) for r in clean)]
    )
    assert collect(drop_contaminated(docs, benchmark), "doc_id", "text") == sort_rows(
        clean
    )


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (ITEMS, [])])
def test_empty_documents_or_benchmark(spark, rows, items):
    marked = mark_contaminated(documents(spark, rows), table(spark, "benchmark", items))
    assert collect(marked, "contaminated") == [(False,)] * len(rows)
