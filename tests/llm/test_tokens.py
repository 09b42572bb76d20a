"""Test token files and token counts, using the tokenizers library as the reference."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, chain, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import ipc
from pyspark import TaskContext
from pyspark.sql.functions import lit

from edgeloom.errors import MalformedInputError, OutputExistsError
from edgeloom.llm.token_counts import TokenLedger, count_tokens, token_count
from edgeloom.llm.token_files import (
    SequenceFile,
    SequenceFormat,
    read_token_files,
    write_token_files,
)
from edgeloom.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import assert_rows, make_df, get_physical_plan

# "#" encodes to token ID 2, so the end-of-document ID also occurs within documents.
LAYOUT = SequenceFormat(end_id=2, sequence_length=16, sequences_per_batch=3)
ROWS = [(n * 7 % 101, generate_text(n, n % 40)) for n in range(100)] + [
    *enumerate(EDGE_CASE_TEXTS, 200)
]
ROWS += [
    (None, "no id"),
    (300, "#<|endoftext|>#"),
    (-5, generate_text(1, 20_000)),
    *[(400, "copy")] * 3,
]
CHANGES_SCHEMA = (
    "change string, source string, lang string, tokenizer_version string, n_tokens bigint, "
    "n_bytes bigint"
)


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_ids(plain_ids, file_name):
    rng = Random(1)
    fragments = [*"ab Z9.,'s \n\t\r\x1c\x85   　é…語😀", "  ", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + [*EDGE_CASE_TEXTS]
    tokenizer = Tokenizer.load(file_name)
    for batch in (texts, texts[::-1], [None], [""]):
        ids, offsets = tokenizer.encode(pa.array(batch, pa.string()))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [plain_ids(text, file_name) for text in batch]


def test_round_trip_with_task_retries(spark, tmp_path, tokenizer, plain_ids):
    class FlakyTokenizer:
        version, id_type = tokenizer.version, tokenizer.id_type

        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            return tokenizer.encode(texts)

    session = spark.newSession()
    output_dir = tmp_path / "out [1] é"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    manifest_df = write_token_files(
        documents(session, ROWS), output_dir, FlakyTokenizer(), LAYOUT
    )
    file_names = sorted(row.file_name for row in manifest_df.collect())
    assert 1 < len(file_names) < len([*(output_dir / "sequences").iterdir()])

    expected_ids = [[*plain_ids(text), 2] for _, text in sort_rows(ROWS)]
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in sort_rows(ROWS)]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(map(len, expected_ids))
    ]

    unpadded_sequences = []
    for file_name in file_names:
        with SequenceFile(str(output_dir / "sequences" / file_name)) as file:
            unpadded_sequences += [ids.filter(mask).to_pylist() for ids, mask in file]
    assert [*chain(*unpadded_sequences)] == [*chain(*expected_ids)]
    assert sum(len(ids) != 16 for ids in unpadded_sequences) <= len(file_names)


def test_token_files_support_streaming_and_random_access(
    spark, tmp_path, tokenizer, plain_ids
):
    text = generate_text(1, 500)
    write_token_files(documents(spark, [(1, text)]), tmp_path, tokenizer, LAYOUT)
    (path,) = (tmp_path / "sequences").iterdir()
    stream = ipc.open_stream(path.read_bytes()[len(b"ARROW1\0\0") :])
    assert stream.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    with SequenceFile(str(path)) as file:
        allocated_before = pa.total_allocated_bytes()
        ids, mask = file[40]
        assert pa.total_allocated_bytes() <= allocated_before
        assert ids.to_numpy(zero_copy_only=True).tolist() == plain_ids(text)[640:656]
        assert mask.true_count == 16 and len(file) == len(stream.read_all())
    with pytest.raises(OutputExistsError):
        write_token_files(documents(spark, []), tmp_path, tokenizer, LAYOUT)


def test_empty_input_writes_empty_dataset(spark, tmp_path, tokenizer):
    assert write_token_files(
        documents(spark, []), tmp_path, tokenizer, LAYOUT
    ).isEmpty()
    assert read_token_files(spark, tmp_path).isEmpty()


def test_counts_tokens_per_tokenizer_version(spark, tokenizer, plain_ids):
    count_exprs = {"bpe": token_count(spark, tokenizer), "one": lit(1)}
    counts_df = count_tokens(
        documents(spark, ROWS).withColumn("N_tokens", lit("x")), count_exprs
    )
    assert collect(
        counts_df, "doc_id", "tokenizer_version", "n_tokens", "n_bytes"
    ) == sort_rows(
        (doc_id, version, count, len((text or "").encode()))
        for doc_id, text in ROWS
        for version, count in (("bpe", len(plain_ids(text))), ("one", 1))
    )
    assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    assert collect(count_tokens(documents(spark, []), count_exprs), "n_tokens") == []


def test_ledger_matches_full_recompute_after_each_batch(spark, tmp_path):
    rng, current_docs, snapshots = Random(2), {}, []
    for batch_id in range(3):
        changes = []
        for doc_id in rng.choices(range(40), k=60):
            group_key = (
                rng.choice(["a", None]),
                rng.choice(["en", None]),
                rng.choice(["v1", "v2"]),
            )
            old = current_docs.pop(doc_id, None)
            new = (*group_key, rng.choice([None, 0, 7, 2**40]), 3)
            if old and rng.random() < 0.4:
                changes.append(("delete", *old))
            else:
                update_rows = (
                    [("revised_from", *old), ("revised_to", *new)] if old else None
                )
                changes, current_docs[doc_id] = (
                    changes + (update_rows or [("insert", *new)]),
                    new,
                )
        totals = {row[:3]: Counter() for row in current_docs.values()}
        for row in current_docs.values():
            totals[row[:3]].update(docs=1, tokens=row[3] or 0, size=row[4])
        snapshots.append(
            [(*group_key, *sums.values()) for group_key, sums in totals.items()]
        )

        ledger = TokenLedger(spark, tmp_path)
        batch_df = make_df(spark, changes, CHANGES_SCHEMA)
        assert [
            ledger.commit(batch_df, batch_id),
            ledger.commit(batch_df, batch_id),
        ] == [True, False]
        assert_rows(ledger.totals(), snapshots[-1])
    assert not ledger.commit(batch_df, 0)
    assert_rows(ledger.totals(as_of=1), snapshots[1])


def test_rejected_batches_leave_ledger_unchanged(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    row = ("a", "en", "v1", 5, 9)
    assert ledger.totals().isEmpty() and ledger.commit(
        make_df(spark, [], CHANGES_SCHEMA), 0
    )
    ledger.commit(make_df(spark, [("insert", *row)], CHANGES_SCHEMA), 5)
    for batch_id, changes in [(4, ["insert"]), (6, [None]), (6, ["delete", "delete"])]:
        with pytest.raises(MalformedInputError):
            ledger.commit(
                make_df(spark, [(change, *row) for change in changes], CHANGES_SCHEMA),
                batch_id,
            )
    assert_rows(ledger.totals(), [("a", "en", "v1", 1, 5, 9)])
    ledger.commit(make_df(spark, [("delete", *row)], CHANGES_SCHEMA), 6)
    assert ledger.totals().isEmpty()
