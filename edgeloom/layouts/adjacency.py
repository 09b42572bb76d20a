"""Adjacency lists of bounded size for key-value graph stores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    sort_array,
    struct,
    transform,
)

from edgeloom.operators.edges import drop_null_ends, explode_edge_endpoints
from edgeloom.operators.numbering import add_running_totals
from edgeloom.operators.skew import KeyProfile, split_hot_keys
from edgeloom.runtime.files import PathLike
from edgeloom.runtime.scratch import checkpoint_with_count
from edgeloom.runtime.session import (
    ROWS_PER_TASK_SETTING,
    child_session,
    bind_to_session,
    bind_to_small_task_session,
    rows_per_task,
    session_settings,
    small_task_session,
    compute_task_count,
)
from edgeloom.sinks.tables import write_table

_VERTEX_KEYS = ["vertex_id", "relation", "direction"]
# Fraction of the usual rows per task. Each task buffers its rows in three sorts at once (two for
# the aggregation, one for the write), and each row carries two string columns.
_ROW_FRACTION = 1 / 5
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def adjacency_segments(edges: DataFrame, segment_size: int = 1000) -> DataFrame:
    """Split each vertex's sorted ``out`` and ``in`` neighbours into arrays of ``segment_size``.

    Duplicates are kept, and ``segment_no`` is zero-based. Regular vertices have their neighbours
    collected and sliced. Hot vertices are never collected into one array: a distributed running
    count assigns their neighbours to segments. In both cases the task count scales with the edge
    count, regardless of the session's partition settings.
    """
    endpoints = explode_edge_endpoints(
        drop_null_ends(edges).select("relation", "src", "dst")
    )
    profile = KeyProfile(endpoints, _VERTEX_KEYS)
    regular, hot = split_hot_keys(endpoints, _VERTEX_KEYS, profile)
    task_rows = math.ceil(rows_per_task(edges.sparkSession) * _ROW_FRACTION)
    segment_session = child_session(
        edges.sparkSession, {ROWS_PER_TASK_SETTING: task_rows}
    )
    segments = _segment_by_slicing(
        regular, segment_size, compute_task_count(segment_session, profile.total)
    )
    if hot is not None:
        hot = bind_to_small_task_session(
            bind_to_session(hot, segment_session), total=profile.total
        )
        segments = segments.unionByName(_segment_by_position(hot, segment_size))
    return segments.select(
        "relation", "direction", "vertex_id", "segment_no", "neighbours"
    )


def write_adjacency_segments(
    edges: DataFrame, output_path: PathLike, segment_size: int = 1000
) -> DataFrame:
    """Write ``adjacency_segments`` partitioned by relation and direction, and return the table."""
    spark = edges.sparkSession
    # Each scan task buffers all endpoints of its input split for the shuffle, and the split size
    # comes from the session that created the scan.
    split_bytes = small_task_session(spark).conf.get(_SPLIT_BYTES_SETTING)
    with session_settings(spark, {_SPLIT_BYTES_SETTING: split_bytes}):
        return write_table(
            adjacency_segments(edges, segment_size),
            output_path,
            ["relation", "direction"],
        )


def _segment_by_slicing(endpoints: DataFrame, size: int, num_tasks: int) -> DataFrame:
    """Collect each vertex's neighbours into a sorted array and slice it into segments.

    Shuffling before aggregating avoids a map-side sort of each input split. Range partitioning
    limits each task to a few output directories.
    """
    partitioned = endpoints.repartitionByRange(
        num_tasks, "relation", "direction", "vertex_id"
    )
    adjacency = partitioned.groupBy(*_VERTEX_KEYS).agg(
        sort_array(collect_list("neighbour_id")).alias("all")
    )
    numbered = adjacency.withColumn(
        "segment_no", explode(expr(f"sequence(0L, (size(all) - 1) div {size})"))
    )
    neighbours = F.slice("all", (col("segment_no") * size + 1).cast("int"), size)
    return numbered.select(*_VERTEX_KEYS, "segment_no", neighbours.alias("neighbours"))


def _segment_by_position(endpoints: DataFrame, size: int) -> DataFrame:
    """Assign neighbours to segments using a distributed running count.

    Duplicates of a neighbour are shuffled as one row covering the positions [start, stop).
    """
    counts, row_count = checkpoint_with_count(
        endpoints.groupBy(*_VERTEX_KEYS, "neighbour_id").count()
    )
    offsets = add_running_totals(
        counts, _VERTEX_KEYS, ["neighbour_id"], {"stop": col("count")}, row_count
    )
    spans = offsets.withColumn("start", col("stop") - col("count")).withColumn(
        "segment_no",
        explode(expr(f"sequence(start div {size}, (stop - 1) div {size})")),
    )
    segment_start = col("segment_no") * size
    copies = least("stop", segment_start + size) - greatest("start", segment_start)
    segment_keys = [*_VERTEX_KEYS, "segment_no"]
    runs = spans.select(
        *segment_keys, "neighbour_id", copies.cast("int").alias("copies")
    )
    partitioned = runs.repartition(
        compute_task_count(endpoints.sparkSession, row_count), *segment_keys
    )
    entries = sort_array(collect_list(struct("neighbour_id", "copies")))
    repeated = transform(entries, lambda e: array_repeat(e.neighbour_id, e.copies))
    return partitioned.groupBy(*segment_keys).agg(flatten(repeated).alias("neighbours"))
