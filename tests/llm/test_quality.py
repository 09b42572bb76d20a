"""Tests for the quality rules and the quality classifier.

Rules are checked against reference counts and exact binomial tail probabilities, and the
classifier is evaluated on held-out data.
"""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from edgeloom.llm.quality_classifier import (
    fit_linear_svm,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from edgeloom.llm.quality_rules import (
    QualityRule,
    apply_rules,
    calibrate_cutoffs,
    add_max_allowed_failures,
    text_signals,
)
from edgeloom.llm.queries import quality_scores, quality_verdicts
from edgeloom.llm.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    sort_rows,
    generate_text,
    split_words,
    table,
)
from tests.support import assert_rows, make_df, get_physical_plan

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NOISE_RULES = [QualityRule("noise", "noise", "n_words", (0.1, 0.2, 0.3))]


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_reference(spark):
    rng = Random(1)
    parts = ["a", "b", "é😀", "#|", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 30_000,
        generate_text(1, 30_000),
        f"{generate_text(2, 30)} {'x ' * 30}",
    ]
    rows = [*enumerate(texts), (None, "a\na"), (None, "a\na")]
    signals = text_signals(
        documents(spark, rows).withColumn("N_WORDS", lit("replaced"))
    )
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert collect(signals, "doc_id", *SIGNALS) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(
        signals
    ) and "Python" not in get_physical_plan(signals)


def test_binomial_bound_is_exact(spark):
    rate = Fraction(1, 20)
    significance = Fraction(1, 10_000)
    expected = []
    for n in (180, 500, 3000):
        pmf = (
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20)
        )
        expected.append((n, sum(tail <= significance for tail in accumulate(pmf)) - 1))
    trials = make_df(spark, [(n,) for n in (0, 179, 180, 500, 3000)], "n bigint")
    assert_rows(add_max_allowed_failures(trials, "n", 0.05, 1e-4), expected)


def test_selects_best_statistically_valid_cutoff_per_stratum(spark):
    # With 400 good documents and 16 hypotheses tested, at most 9 false rejections are allowed.
    strata = {
        "clean": [(1, 5, 391), (1, 15, 9), (0, 15, 50), (0, 25, 50)],
        None: [(1, 5, 390), (1, 15, 10), (0, 15, 50), (0, 25, 50)],
        "noisy": [(1, 35, 400), (0, 99, 50)],
        "small": [(1, 0, 20), (0, 99, 50), (None, 0, 400)],
    }
    rows = [
        (lang, q, noise)
        for lang in strata
        for q, noise, n in strata[lang]
        for _ in range(n)
    ]
    labels = table(
        spark, "labels", [(n, row[1], None) for n, row in enumerate(rows)] * 2
    )
    signal_rows = [(n, lang, noise) for n, (lang, _, noise) in enumerate(rows)]
    signals = make_df(
        spark, signal_rows * 2, "doc_id int, lang string, noise int"
    ).withColumns({"n_words": lit(100), "base_failed": lit(False)})
    cutoffs = calibrate_cutoffs(signals, labels, rules=NOISE_RULES)
    assert_rows(
        cutoffs,
        [
            ("clean", {"noise": 0.1}, 400, 100, 9, 100),
            (None, {"noise": 0.2}, 400, 100, 0, 50),
            ("noisy", {}, 400, 50, 0, 0),
        ],
    )
    rejected = apply_rules(signals, cutoffs, rules=NOISE_RULES).filter("NOT kept")
    actual = rejected.select("lang", "noise", "failed_rules").distinct()
    assert_rows(
        actual,
        [("clean", 15, ["noise"]), ("clean", 25, ["noise"]), (None, 25, ["noise"])],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, generate_text(1, 60)), (None, "# " * 60)]]
)
def test_only_base_rules_apply_without_labels(spark, rows):
    signals = text_signals(documents(spark, rows))
    result = apply_rules(
        signals, calibrate_cutoffs(signals, table(spark, "labels", []))
    )
    assert collect(result, "doc_id", "kept") == sort_rows((n, n == 2) for n, _ in rows)


def test_rules_keep_good_documents_and_reject_bad_ones(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = quality_verdicts(spark, data_dir).join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = result.filter("NOT base_failed").collect()
    assert mean(row.kept for row in rows if row.quality) >= 0.99
    assert mean(row.kept for row in rows if not row.quality) <= 0.05


def test_linear_svm_finds_maximum_margin():
    rows = [(np.array([0]), np.array([x])) for x in (1.0, 4.0, -1.0, -3.0)]
    weights, bias = fit_linear_svm(rows, [1, 1, -1, -1], 1, cost=10, tolerance=1e-9)
    assert (weights[0], bias) == pytest.approx((1, 0), abs=1e-6)
    weights, bias = fit_linear_svm(rows[::2], [1, -1], 1, cost=0.1, tolerance=1e-9)
    assert (weights[0], bias) == pytest.approx((0.2, 0), abs=1e-6)


def test_log_count_ratios_are_smoothed_and_zero_for_unseen_features():
    ratios = log_count_ratios(bad=np.array([3.0, 1, 0]), good=np.array([0.0, 4, 0]))
    assert ratios == pytest.approx(np.log([1 / 4, 5 / 2, 1]))


def test_classifier_handles_edge_cases_with_capped_training_sample(spark, tiny_tasks):
    # Synthetic low-quality text: pipe-separated words, or a single repeated line.
    def make_text(n: int) -> str:
        return [
            generate_text(n, 60),
            generate_text(n, 60).replace(" ", " | "),
            f"{generate_text(n, 9)}\n" * 20,
        ][n % 3]

    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, generate_text(0, 40_000)),
        *[(None, make_text(1))] * 2,
    ]
    docs = documents(spark, [*((n, make_text(n)) for n in range(150)), *edge_case_rows])
    label_rows = [(n, int(n % 3 == 0), None) for n in range(120)] + [
        (0, 0, 0),
        (500, None, 0),
    ]
    model = train_quality_model(docs, table(spark, "labels", label_rows), max_rows=60)
    actual = collect(score_quality(docs, model), "doc_id", "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert [row[2] for row in actual[:152]] == [0, 0, *[1, 0, 0] * 50]
    assert actual[152][1] == actual[153][1] and len(actual) == 150 + len(edge_case_rows)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(1, 0, 0)], 0), ([(1, 1, 0)], 1)]
)
def test_classifier_without_both_classes(spark, labels, predicted):
    docs = documents(spark, [(1, "some words")])
    model = train_quality_model(
        docs if labels else docs.limit(0), table(spark, "labels", labels)
    )
    assert collect(score_quality(docs, model), "predicted") == [(predicted,)]
    assert collect(score_quality(docs.limit(0), model), "score") == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored = quality_scores(spark, data_dir).filter("held_out")
    rows = scored.join(load_table(spark, data_dir, "labels"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            mean(row.predicted == quality for row in rows if row.quality == quality)
            >= 0.9
        )
