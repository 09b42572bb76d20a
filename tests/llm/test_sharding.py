"""Test shard sizes, round trips and the distribution of the communication matrix."""

from __future__ import annotations

import math
from collections import Counter
from statistics import correlation

import numpy as np
import pytest
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql.functions import lit

from edgeloom.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    sort_rows,
    generate_text,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (9, generate_text(1, 50_000)),
    *[(10, "copy")] * 35,
]


def test_matrix_marginals_match_block_and_target_sizes():
    block_sizes = np.array([5, 0, 900, 33, 62])
    target_sizes = np.array([334, 333, 0, 333])
    matrix = np.array(
        [
            CommunicationMatrix(block_sizes, target_sizes, -3).row(block)
            for block in range(5)
        ]
    )
    assert [*matrix.sum(axis=1)] == [*block_sizes] and [*matrix.sum(axis=0)] == [
        *target_sizes
    ]


def test_matrix_follows_hypergeometric_distribution():
    block_sizes = np.array([2, 3, 4])
    target_sizes = np.array([5, 4])
    trials = 4000
    counts = Counter(
        CommunicationMatrix(block_sizes, target_sizes, seed).row(2)[0]
        for seed in range(trials)
    )
    for k in range(5):
        probability = math.comb(5, k) * math.comb(4, 4 - k) / math.comb(9, 4)
        assert counts[k] / trials == pytest.approx(probability, abs=0.025)


def test_hypergeometric_sampling_handles_large_populations():
    rng = np.random.default_rng(1)
    category_sizes = np.array([6, 3, 1]) * 10**9
    sample_size = 10**6
    samples = np.array(
        [
            sample_multivariate_hypergeometric(rng, category_sizes, sample_size)
            for _ in range(400)
        ]
    )
    assert set(samples.sum(axis=1)) == {sample_size}
    assert samples.mean(axis=0) == pytest.approx([6e5, 3e5, 1e5], abs=100)
    assert samples[:, 0].std() == pytest.approx(
        math.sqrt(sample_size * 0.6 * 0.4), rel=0.15
    )


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path, tiny_tasks):
    rows = ROWS + [(n, "more") for n in range(100, 1000)]
    docs_df = documents(spark, rows).repartition(5).withColumn("Shard", lit("replaced"))
    written_df = write_shards(docs_df, tmp_path / "out", 3, seed=1)
    assert collect(written_df, "doc_id", "text") == sort_rows(rows)
    for shard, size in enumerate([315, 314, 314]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == [*range(size)]


def test_shuffle_randomizes_order_deterministically_per_seed(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    def get_shuffled_positions(df, seed):
        rows = shuffle_into_shards(df, 4, seed).collect()
        return [500 * row.shard + row.slot for row in sorted(rows)]

    docs_df = spark.range(2000, numPartitions=4).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    positions = get_shuffled_positions(docs_df, 1)
    assert (
        sorted(positions) == [*range(2000)]
        and abs(correlation(positions, range(2000))) < 0.08
    )
    assert abs(correlation(positions, get_shuffled_positions(docs_df, 2))) < 0.08
    assert (
        get_shuffled_positions(
            docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema), 1
        )
        == positions
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, ROWS[:2]), 8)
    assert collect(sharded_df, "shard", "slot") == [(0, 0), (1, 0)]
    assert (
        collect(write_shards(documents(spark, []), tmp_path / "out", 8), "shard") == []
    )
