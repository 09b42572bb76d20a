"""Test each corpus pipeline stage with injected duplicates, contamination and edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyarrow import parquet

import corpus_pipeline
from edgeloom.llm import recipes
from edgeloom.llm.tables import SCHEMAS
from edgeloom.runtime.scratch import store
from tests.llm.corpus import collect, documents, replace_words, generate_text
from tests.support import arrow_table

ALPHABETS = {"en": "abcdefgh", "de": "mnopqrst"}
BENCHMARK_ITEM = generate_text("item", 25, ALPHABETS["en"])
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 80, ALPHABETS[lang]), lang, f"src{n % 20 if n % 3 else 0}")
    for n, lang in enumerate(["en", "en", "de"] * 40)
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    for name, rows in {
        "benchmark": [(1, BENCHMARK_ITEM), (2, None)],
        "documents": [],
    }.items():
        parquet.write_table(
            arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    unlabelled = [(200, generate_text(200, 2000, ALPHABETS["de"]), None, None)]
    rejected = [
        (300, None, "en"),
        (301, "", "en"),
        (302, "1 2 3", "de"),
        (None, "漢字", None),
    ]
    duplicates = [
        CLEAN_DOCUMENTS[0],
        (400, *CLEAN_DOCUMENTS[1][1:]),
        (401, replace_words(CLEAN_DOCUMENTS[2][1], 40), "de", "src1"),
    ]
    contaminated = [
        (
            500,
            f"{generate_text(500, 50, ALPHABETS['en'])} {BENCHMARK_ITEM}",
            "en",
            "src2",
        )
    ]
    docs = documents(
        spark, CLEAN_DOCUMENTS + unlabelled + rejected + duplicates + contaminated
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, data_dir))
        stage_outputs.append(collect(docs, "doc_id", "text", "lang", "source"))

    expected = [*CLEAN_DOCUMENTS, (*unlabelled[0][:2], "de", None)]
    assert stage_outputs[:3] == [
        sorted(expected + duplicates + contaminated),
        expected + contaminated,
        expected,
    ]
    assert (
        set(stage_outputs[3]) < set(expected)
        and max(Counter(stage_outputs[3]).values()) == 2
    )
    assert stage_outputs[4] == stage_outputs[3]
    positions = [
        slot * recipes.N_SHARDS + shard
        for slot, shard in collect(docs, "slot", "shard")
    ]
    assert positions == [*range(len(stage_outputs[3]))]


def test_empty_input(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result.isEmpty()
