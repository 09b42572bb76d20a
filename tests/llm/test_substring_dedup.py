"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from edgeloom.llm import super_kmers
from edgeloom.llm.columns import document_keys
from edgeloom.llm.substring_dedup import plan_buckets, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    sort_rows,
    generate_text,
    split_words,
)


def reference_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            sorted(removed_positions),
            retained_words,
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(20, 10**7), (20, 20_000), (3, 9000), (1, 9000)]
)
def test_dedup_matches_reference(spark, tiny_tasks, width, bucket_bytes):
    rng = Random(1)
    passage = generate_text("passage", 70).split()

    def make_text(n: int) -> str:
        start = rng.randrange(50)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 60])]
        words = [
            *generate_text(n, rng.randrange(30)).split(),
            *excerpt,
            *generate_text(-n, n % 25).split(),
        ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    rows = [(n * 37 % 211 - 50, make_text(n)) for n in range(120)] + [
        *enumerate(EDGE_CASE_TEXTS, 300)
    ]
    rows += [(400 + n, " ".join(rng.choices("ab", k=300))) for n in range(10)]
    rows += [
        (500, "la " * 5000),
        (501, f"{generate_text(1, 4000)} " * 2),
        (None, " ".join(passage)),
    ]
    rows += [(502, generate_text("twice", 40))] * 2 + [
        (600 + n, generate_text("copy", 45)) for n in range(60)
    ]
    docs_df = (
        documents(spark, rows).repartition(3).withColumn("Removed", lit("replaced"))
    )
    deduped_df = remove_repeated_passages(docs_df, width, bucket_bytes)
    actual = [
        (
            *id_and_counts,
            [pos for span in spans for pos in range(*span)],
            split_words(text),
        )
        for *id_and_counts, spans, text in collect(
            deduped_df, "doc_id", "n_words", "n_removed", "removed", "text"
        )
    ]
    assert actual == reference_dedup(rows, width)


def test_preserves_text_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny \n"), (3, "é a b c")]
    rows += [(4, None), (4, ""), (5, "a b")]
    actual = collect(
        remove_repeated_passages(documents(spark, rows), 3), "doc_id", "text"
    )
    assert actual == [
        (1, "a b c"),
        (2, " x\n\ny \n"),
        (3, "é "),
        (4, None),
        (4, ""),
        (5, "a b"),
    ]


def test_rows_with_same_id_and_different_text_are_distinct_documents(spark):
    docs_df = documents(spark, [(1, "a b c x"), (1, "y a b c")])
    assert collect(remove_repeated_passages(docs_df, 3), "n_removed") == [(0,), (3,)]


def test_empty_input(spark):
    assert collect(remove_repeated_passages(documents(spark, [])), "n_removed") == []


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    hash_windows = super_kmers.hash_windows
    monkeypatch.setattr(
        super_kmers, "hash_windows", lambda *args: 0 * hash_windows(*args)
    )
    texts = ["a b c d", "a b x d", "b c d e"]
    batch = pa.record_batch(
        {"text": texts, "doc_key": [1, 2, 3], "text_hash": [0, 0, 0]}
    )
    partitioner = super_kmers.Partitioner(3)
    run_batches = partitioner.repeated_runs([partitioner.blocks(batch)], 1000)
    assert [run for run_batch in run_batches for run in run_batch.tolist()] == [
        [3, 0, 0, 1]
    ]


def test_shared_boilerplate_does_not_skew_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 25)} {generate_text('line', 15)} {generate_text(-n, 25)}",
        )
        for n in range(1, 1500)
    ]
    texts_df = documents(spark, rows).select(
        "text", *(c.alias(n) for n, c in document_keys().items())
    )
    bucket_sizes, (batch,) = Counter(), texts_df.toArrow().combine_chunks().to_batches()
    for block in plan_buckets(texts_df, 20, 30_000).blocks(batch).to_pylist():
        bucket_sizes[block["bucket"]] += len(block["strings"])
    assert len(bucket_sizes) > 30 and max(
        bucket_sizes.values()
    ) < 1.5 * bucket_sizes.total() / len(bucket_sizes)
