"""Edge table transformations. These accept any id type and pass other columns through."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, stack, struct, when

from edgeloom.catalog import RELATIONS, Relation
from edgeloom.functions.fields import starts_with_digit
from edgeloom.functions.relations import relation_no
from edgeloom.operators.projection import with_columns_no_pushdown

KeyOrder = Literal["text", "native"]


def drop_header_rows(df: DataFrame, column: str = "line") -> DataFrame:
    """Drop headers at any position by keeping rows whose ``column`` starts with an ASCII digit."""
    return df.filter(starts_with_digit(col(column).cast("string")))


def drop_null_ends(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.filter(col(src).isNotNull() & col(dst).isNotNull())


def select_relation_edges(
    edges: DataFrame, relation: str, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Select one relation's non-null endpoint pairs, aliased to ``src`` and ``dst``."""
    relation_edges = drop_null_ends(edges).filter(col("relation") == relation)
    return relation_edges.select(col("src").alias(src), col("dst").alias(dst))


def compact_edges(
    edges: DataFrame, relations: Sequence[Relation] = RELATIONS
) -> DataFrame:
    """Return ``src``, ``dst``, ``relation_no`` for edges of ``relations`` with no null endpoint."""
    endpoints = drop_null_ends(edges).select("relation", "src", "dst")
    encoded = with_columns_no_pushdown(
        endpoints, {"relation_no": relation_no(relations)}
    )
    return encoded.filter(col("relation_no").isNotNull()).drop("relation")


def reverse_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Swap the endpoints of every edge."""
    return edges.withColumns({src: col(dst), dst: col(src)})


def orient_edges(edges: DataFrame, is_undirected: Column) -> DataFrame:
    """Canonicalize edges matching ``is_undirected`` so that ``src`` is the smaller endpoint."""
    src, dst = col("src"), col("dst")
    needs_swap = is_undirected & (src > dst)
    return edges.withColumns(
        {
            "src": when(needs_swap, dst).otherwise(src),
            "dst": when(needs_swap, src).otherwise(dst),
        }
    )


def symmetrize_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Emit every edge in both directions in one scan, without deduplicating: n rows produce 2n."""
    directions = array(
        struct(col(src).alias(src), col(dst).alias(dst)),
        struct(col(dst).alias(src), col(src).alias(dst)),
    )
    other_cols = [name for name in edges.columns if name not in (src, dst)]
    return edges.select(inline(directions), *other_cols).select(*edges.columns)


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Emit one row per edge endpoint, with ``direction``, ``vertex_id`` and ``neighbour_id``."""
    endpoints = stack(lit(2), lit("out"), "src", "dst", lit("in"), "dst", "src")
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        *other_cols, endpoints.alias("direction", "vertex_id", "neighbour_id")
    )


def sort_key(key: str, order: KeyOrder) -> Column:
    """Return a sort expression: ``text`` sorts by UTF-8 bytes (1, 10, 2), ``native`` by type."""
    if order not in ("text", "native"):
        raise ValueError(f"unknown key order {order!r}")
    return col(key).cast("string") if order == "text" else col(key)


def cluster_edges(
    edges: DataFrame,
    key: str = "src",
    order: KeyOrder = "text",
    num_partitions: int | None = None,
    prefix_cols: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``key``, then by the other columns, so that each vertex's edges are contiguous.

    ``prefix_cols``, such as the relation, sort before the key. A key never spans two partitions,
    so it never spans two output files. To split a hot key across tasks, write it through
    ``edgeloom.plans.table_index`` with ``Layout.EVEN_FILES``.
    """
    partition_keys = [*prefix_cols, sort_key(key, order)]
    other_cols = [name for name in edges.columns if name not in (key, *prefix_cols)]
    count_args = [] if num_partitions is None else [num_partitions]
    return edges.repartitionByRange(*count_args, *partition_keys).sortWithinPartitions(
        *partition_keys, *other_cols
    )


def forward_index(edges: DataFrame, order: KeyOrder = "text") -> DataFrame:
    """Build the out-edge index: the same ``src``, ``dst`` rows, clustered by source."""
    return cluster_edges(edges, "src", order)


def reverse_index(edges: DataFrame, order: KeyOrder = "text") -> DataFrame:
    """Build the in-edge index: reversed edges, clustered by the original target."""
    return cluster_edges(reverse_edges(edges), "src", order)


def dual_index(edges: DataFrame, order: KeyOrder = "text") -> DataFrame:
    """Build the undirected index, where each vertex's in- and out-neighbours are contiguous."""
    return cluster_edges(symmetrize_edges(edges), "src", order)
