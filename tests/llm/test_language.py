"""Test language identification against a reference implementation and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from edgeloom.llm.batches import partial_sum_by_key
from edgeloom.llm.language import UNDETERMINED, identify_language, train_language_model
from edgeloom.llm.queries import document_languages
from edgeloom.llm.tables import load_table
from tests.llm.corpus import collect, documents, generate_text

ALPHABETS = {"aa": "abcdeé", "bb": "abcdfß", "cc": "abжзий"}
TRAINING_ROWS = [
    (n, generate_text(n, 60 - n, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 5)
]


def extract_features(word: str, order: int) -> list[str]:
    padded = f" {word} "
    ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [padded]


def reference_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS:
        for order in range(6):
            counts[lang, order].update(
                f for w in training_text.split() for f in extract_features(w, order)
            )
    penalty = math.log(10 * max(freqs.total() for freqs in counts.values()))
    costs = Counter()
    words = regex.findall(r"\p{L}+", text.lower())
    n_recognised = 0
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            freq_tables = {lang: counts[lang, order] for lang in ALPHABETS}
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(t[f] for t in freq_tables.values())
            ]:
                for lang, freqs in freq_tables.items():
                    feature_costs = [
                        -math.log(freqs[f] / freqs.total()) if freqs[f] else penalty
                        for f in known_features
                    ]
                    costs[lang] += mean(feature_costs)
                n_recognised += 1
                break
    best_lang = min(costs, key=costs.get)
    posterior = 1 / sum(math.exp(costs[best_lang] - cost) for cost in costs.values())
    return best_lang, posterior * n_recognised / len(words)


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(50, None, "aa"), (51, "12 34", "dd"), (None, "qqq qqq", None)]
    return train_language_model(documents(spark, TRAINING_ROWS + unusable_rows))


def test_unknown_words_back_off_to_shorter_ngrams(spark, model):
    texts = [generate_text(-n, 1 + n % 3, "abcdeéfßж") for n in range(30)]
    texts += [
        TRAINING_ROWS[1][1].split()[0].upper(),
        "ab-cd,7ba qqq",
        "xéx",
        "ab" * 200,
    ]
    predictions = identify_language(documents(spark, enumerate(texts)), model)
    for (_, lang, score), text in zip(
        collect(predictions, "doc_id", "lang_pred", "score"), texts
    ):
        assert (lang, score) == pytest.approx(reference_prediction(text))


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 60_000, ALPHABETS['cc'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 +́ !"),
        (4, "漢字"),
        *[(None, mixed_language_text, "aa")] * 2,
    ]
    docs = documents(spark, rows).withColumn("Score", lit("replaced"))
    assert collect(identify_language(docs, model), "doc_id", "lang_pred", "score") == [
        *[(None, "cc", 1.0)] * 2,
        *((n, UNDETERMINED, 0.0) for n in (1, 2, 3)),
        (4, model.languages[0], 0.0),
    ]
    assert collect(identify_language(documents(spark, []), model), "score") == []


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    predictions = identify_language(documents(spark, [(1, "abc")]), model)
    assert collect(predictions, "lang_pred", "score") == [(UNDETERMINED, 0.0)]


def test_model_respects_max_features(spark):
    small_model = train_language_model(
        documents(spark, TRAINING_ROWS), max_features=400
    )
    assert (
        0
        < sum(len(features.gains) for features in small_model.features.values())
        <= 400
    )
    actual = collect(
        identify_language(documents(spark, TRAINING_ROWS), small_model),
        "lang",
        "lang_pred",
    )
    assert all(lang == predicted for lang, predicted in actual)


def test_learns_script_without_spaces_from_ngrams(spark):
    training_rows = [*TRAINING_ROWS, (90, "山川日月" * 500, "zz")]
    model = train_language_model(documents(spark, training_rows))
    predictions = identify_language(documents(spark, [(1, "日月山川日")]), model)
    assert collect(predictions, "lang_pred") == [("zz",)]


@pytest.mark.parametrize(("limit", "n_rows"), [(1, 500), (400, 10), (10**6, 10)])
def test_partial_sum_aggregates_within_buffer_limit(limit, n_rows):
    tables = (pa.table({"word": range(10), "seen": [n] * 10}) for n in range(50))
    rows = pa.Table.from_batches(partial_sum_by_key(tables, limit)).to_pylist()
    totals = Counter()
    for row in rows:
        totals[row["word"]] += row["seen"]
    assert len(rows) == n_rows and totals == dict.fromkeys(range(10), sum(range(50)))


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = document_languages(spark, data_dir).filter("held_out")
    rows = predictions.join(
        load_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 200 and mean(row.lang == row.lang_pred for row in rows) >= 0.98
