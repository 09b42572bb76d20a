"""Many-to-many joins that avoid overloading any single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from edgeloom.operators.joins import LookupTable, skew_join
from edgeloom.runtime.scratch import checkpoint_with_metric
from edgeloom.runtime.session import rows_per_group, compute_task_count


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is read twice.

    AQE detects skew from input size and would miss such a key. Its matches are instead split into
    tiles of about ``rows_per_group`` rows, which are spread across as many tasks as needed.
    """
    tile_side = math.sqrt(rows_per_group(left.sparkSession))
    tagged_keys = left.select(on, lit(True).alias("is_left")).union(
        right.select(on, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(on).agg(
        ceil(count_if("is_left") / tile_side).alias("_rows"),
        ceil(count_if(~col("is_left")) / tile_side).alias("_columns"),
    )
    tiles_per_key = col("_rows") * col("_columns")
    hot_keys, num_tiles = checkpoint_with_metric(
        grid_sizes.filter(tiles_per_key > 1), F.sum(tiles_per_key)
    )
    if not num_tiles:
        return skew_join(left, right, on)

    grid_lookup = LookupTable(hot_keys)
    tile_keys = [on, "_rows", "_columns"]
    num_tasks = compute_task_count(
        left.sparkSession, num_tiles * rows_per_group(left.sparkSession)
    )

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = grid_lookup.join_to(df, on).fillna(1, [salt_col, replica_col])
        salted = with_grid.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.repartition(num_tasks, *tile_keys).hint("merge")

    joined = partition_by_tile(left, "_rows", "_columns").join(
        partition_by_tile(right, "_columns", "_rows"), tile_keys
    )
    return joined.drop("_rows", "_columns")


def join_top_ranked(
    requests: DataFrame, ranked: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each request to the ``ranked`` rows whose 1-based ``seat_no`` is at most ``wanted``.

    The bit length of the rank is part of the join key, so a request matches fewer than twice the
    rows it asks for, regardless of the length of the list.
    """

    def bit_length(column: str) -> Column:
        return length(F.bin(column))

    exploded = requests.withColumn(
        "_bits", explode(sequence(lit(1), bit_length("wanted")))
    )
    joined = skew_join(
        exploded, ranked.withColumn("_bits", bit_length("seat_no")), [*on, "_bits"]
    )
    return joined.filter(col("seat_no") <= col("wanted")).drop("_bits")
