"""Test the built-in corpus queries against their reference SQL or the source tables."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from edgeloom.llm import queries, recipes
from edgeloom.llm.tables import SCHEMAS
from tests.support import assert_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def sql(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection.sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries.TEXT_SIGNALS_SQL),
        (queries.deduplicated_passages, queries.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=["signals", "passages"],
)
def test_query_matches_reference_sql(spark, data_dir, sql, query, statement):
    expected = sql(statement)
    assert_rows(query(spark, data_dir).select(*expected.columns), expected.fetchall())


def test_source_mixture_matches_domain_weights(spark, data_root):
    token_counts = Counter()
    for row in queries.source_mixture(spark, str(data_root / "sf0.1")).collect():
        token_counts[row.domain] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "science": 0.2}, abs=0.01)


def test_shuffled_shards_contain_all_documents(spark, data_dir, sql):
    rows = queries.shuffled_shards(spark, data_dir).collect()
    texts = sql("SELECT doc_id, encode(text) FROM documents ORDER BY 1").fetchall()
    assert sorted(row[:3] for row in rows) == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    ]
    positions = sorted(row.slot * recipes.N_SHARDS + row.shard for row in rows)
    assert positions == [*range(len(texts))]


def test_token_checksums(spark, data_dir, sql, plain_ids):
    doc_ids, texts = zip(
        *sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    token_ids = [np.array([*plain_ids(text), 2], "<u4") for text in texts]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(doc_ids, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    assert_rows(queries.token_sequences(spark, data_dir), expected)


def test_contamination_flags_documents_containing_benchmark_text(spark, data_dir, sql):
    match_sql = (
        "SELECT doc_id, bool_or(contains(d.text, b.text)) FROM documents d, benchmark b"
    )
    actual_df = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_rows(actual_df, sql(f"{match_sql} GROUP BY doc_id").fetchall())


def test_exact_duplicates_share_class_id(spark, data_dir, sql):
    class_ids = dict(
        queries.near_duplicates(spark, data_dir).select("doc_id", "class_id").collect()
    )
    id_pairs = sql(
        "SELECT doc_id, min(doc_id) OVER (PARTITION BY text) FROM documents"
    ).fetchall()
    assert len(class_ids) == len(id_pairs) and all(
        class_ids[a] == class_ids[b] for a, b in id_pairs
    )
