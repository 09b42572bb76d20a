"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

A uniformly random permutation of partitioned rows is equivalent to four steps: sample how many rows
each source block sends to each target, from the distribution such a permutation induces; permute
each block; exchange the rows; and permute each target (Gustedt, "Randomized permutations in a
coarse grained parallel environment", 2003). This takes one shuffle and no global sort.

Each target is a task-sized split of a shard, so large shards are written by many tasks in parallel.
The matrix is never materialized: each task samples only the matrix row for its own block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from edgeloom.llm.batches import sizes_to_offsets
from edgeloom.llm.columns import pack, unpack
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import store_with_metric
from edgeloom.runtime.session import compute_task_count

TASK_BYTES = 64 * 1024 * 1024
# monotonically_increasing_id() puts the row position in this many low bits, the partition id above.
_POSITION_BITS = 33
# NumPy's sampler requires a population smaller than this.
_HYPERGEOMETRIC_LIMIT = 10**9
# Outcomes beyond this multiple of sqrt(draws) from the mean have probability below 1e-30.
_TAIL_WIDTH = 6


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row, and every permutation is equally likely. Assignment
    ignores row values, so nulls, long texts and duplicates are treated like any other row. With too
    few rows the last shards are empty. The result is deterministic for a given seed and input
    partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id = monotonically_increasing_id()
    with_sort_key = pack(
        docs, {"draw": xxhash64(lit(seed), row_id), "size": octet_length("text")}
    )
    permuted = (
        with_sort_key.sortWithinPartitions("draw")
        .drop("draw")
        .withColumn("origin", row_id)
    )
    # Materialize the blocks so that a retried task sees the same rows in the same positions.
    blocks, total_bytes = store_with_metric(permuted, F.sum("size"))

    counts = dict(
        blocks.groupBy(shiftright("origin", _POSITION_BITS)).count().collect()
    )
    block_sizes = np.array(
        [counts.get(block, 0) for block in range(max(counts, default=0) + 1)]
    )
    n_rows = int(block_sizes.sum())
    n_tasks = max(
        compute_task_count(docs.sparkSession, n_rows),
        math.ceil((total_bytes or 0) / task_bytes),
    )
    splits_per_shard = math.ceil(n_tasks / n_shards)
    target_sizes = np.array(
        [
            _even_split_sizes(size, splits_per_shard)
            for size in _even_split_sizes(n_rows, n_shards)
        ]
    )
    matrix = CommunicationMatrix(block_sizes, target_sizes.ravel(), seed)

    routed = blocks.select(
        "*", inline(array(_route(matrix, splits_per_shard, col("origin"))))
    )
    repartitioned = routed.repartitionById(target_sizes.size, "target")
    target_window = Window.partitionBy("shard", "target").orderBy(
        xxhash64(lit(~seed), "origin")
    )
    slot = col("first_slot") + row_number().over(target_window) - 1
    return unpack(repartitioned, {"shard": col("shard"), "slot": slot})


def write_shards(
    docs: DataFrame, output_dir: PathLike, n_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle rows into new Parquet partitions ``<output_dir>/shard=<n>`` and read them back.

    Reading a shard's files in name order yields its rows in slot order.
    """
    output_dir = Location(docs.sparkSession, output_dir)
    sharded = shuffle_into_shards(docs, n_shards, seed)
    sharded.write.partitionBy("shard").parquet(str(output_dir), compression="zstd")
    stored = output_dir.spark.read.schema(sharded.schema).parquet(
        output_dir.for_reading
    )
    shard_cols = {"shard": col("shard"), "slot": col("slot")}
    return unpack(pack(stored, shard_cols), shard_cols)


@dataclass(frozen=True)
class CommunicationMatrix:
    """The number of rows each block sends to each target under a uniformly random permutation."""

    block_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Sample a block's row by bisecting the blocks and splitting target capacity at each step.

        Each sample is seeded by the range that it splits, so all tasks see the same matrix.
        """
        low = 0
        high = len(self.block_sizes)
        capacities = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = sample_multivariate_hypergeometric(
                rng, capacities, int(self.block_sizes[low:middle].sum())
            )
            if block < middle:
                high, capacities = middle, left_counts
            else:
                low, capacities = middle, capacities - left_counts
        return capacities


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, draws: int
) -> np.ndarray:
    """Sample per-category counts of ``draws`` items without replacement, at any population size."""
    total = int(category_sizes.sum())
    if len(category_sizes) == 1:
        return np.array([draws])
    if total < _HYPERGEOMETRIC_LIMIT:
        return rng.multivariate_hypergeometric(category_sizes, draws)
    left, right = np.array_split(category_sizes, 2)
    n_left = int(left.sum())
    n_right = int(right.sum())
    mean = draws * n_left // total
    half_width = _TAIL_WIDTH * (math.isqrt(draws) + 1)
    outcomes = np.arange(
        max(0, draws - n_right, mean - half_width),
        min(n_left, draws, mean + half_width) + 1,
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log(
        (n_left - k) * (draws - k) / ((k + 1) * (n_right - draws + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    left_draws = int(rng.choice(outcomes, p=weights / weights.sum()))
    halves = (left, left_draws), (right, draws - left_draws)
    return np.concatenate(
        [sample_multivariate_hypergeometric(rng, *half) for half in halves]
    )


def _even_split_sizes(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _route(
    matrix: CommunicationMatrix, splits_per_shard: int, origin: Column
) -> Column:
    """Assign target partitions by slicing each permuted block according to its matrix row."""

    @arrow_udf("target int, shard int, first_slot bigint")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_end_offsets = lru_cache(2)(lambda block: np.cumsum(matrix.row(block)))
        starts = sizes_to_offsets(matrix.target_sizes)
        for origins in batches:
            blocks, positions = np.divmod(origins.to_numpy(), 1 << _POSITION_BITS)
            targets = np.empty(len(positions), np.int32)
            for block in np.unique(blocks).tolist():
                in_block = blocks == block
                targets[in_block] = np.searchsorted(
                    get_end_offsets(block), positions[in_block], side="right"
                )
            shards = targets // splits_per_shard
            fields = [
                targets,
                shards,
                starts[targets] - starts[shards * splits_per_shard],
            ]
            yield pa.StructArray.from_arrays(fields, ["target", "shard", "first_slot"])

    return route(origin)
