"""Audits for unknown, duplicate or inconsistently formatted ids. Ids are compared as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from edgeloom.catalog import FIELD_SEPARATOR, KNOWS, VERTEX_LABELS
from edgeloom.functions.constants import lookup_by_name
from edgeloom.functions.relations import endpoint_label
from edgeloom.functions.values import is_digits
from edgeloom.operators.edges import orient_edges
from edgeloom.operators.joins import lookup_join
from edgeloom.operators.skew import flag_possible_duplicates
from edgeloom.runtime.session import bind_to_small_task_session
from edgeloom.sources.edges import parse_well_formed_edges
from edgeloom.sources.vertices import parse_vertices


def _labelled_endpoints(edges: DataFrame) -> DataFrame:
    """Return ``relation``, ``side``, ``vertex_label`` and ``vertex_id`` for each edge endpoint."""
    stack_args = [
        value
        for side in ("src", "dst")
        for value in (lit(side), endpoint_label(side), side)
    ]
    stacked = stack(lit(2), *stack_args).alias("side", "vertex_label", "vertex_id")
    return edges.select("relation", stacked)


def find_unknown_endpoints(edges: DataFrame, vertex_lines: DataFrame) -> DataFrame:
    """Run the ``dangling_edges`` check on already parsed edges."""
    header_labels = {label: label.capitalize() for label in VERTEX_LABELS}
    label = lookup_by_name(col("vertex_label"), header_labels, "string").alias(
        "vertex_label"
    )
    known_ids = (
        parse_vertices(vertex_lines)
        .filter(col("vertex_id") != "")
        .select(label, "vertex_id")
    )
    endpoints = _labelled_endpoints(edges).filter(
        col("vertex_label").isin(*header_labels.values())
    )
    edge_counts = endpoints.groupBy(*endpoints.columns).agg(count("*").alias("edges"))
    # An anti join could be pushed below the aggregation and process every edge of a hot key.
    joined = edge_counts.join(
        known_ids.groupBy(*known_ids.columns).count(), known_ids.columns, "left"
    )
    return joined.filter(isnull("count")).select(
        "relation", "side", "vertex_id", "edges"
    )


def dangling_edges(edge_lines: DataFrame, vertex_lines: DataFrame) -> DataFrame:
    """Find endpoint ids missing from the vertex shards, with edge counts per relation and side.

    Only labels that are delivered as shards are checked.
    """
    return find_unknown_endpoints(
        parse_well_formed_edges(bind_to_small_task_session(edge_lines, vertex_lines)),
        vertex_lines,
    )


def duplicate_edges(edge_lines: DataFrame) -> DataFrame:
    """Find duplicate edges, with counts of their ``copies``, ``files`` and property ``variants``.

    Friendships are undirected, so both directions count as the same pair.
    """
    edge_keys = ["relation", "src", "dst"]
    edges = orient_edges(parse_well_formed_edges(edge_lines), col("relation") == KNOWS)
    candidates = (
        flag_possible_duplicates(edges, edge_keys)
        .filter("may_repeat")
        .groupBy(*edge_keys)
    )
    report = candidates.agg(
        count("*").alias("copies"),
        count_distinct("file_name").alias("files"),
        count_distinct(coalesce("prop", lit(""))).alias("variants"),
    )
    return report.filter(col("copies") > 1)


def duplicate_vertices(vertex_lines: DataFrame) -> DataFrame:
    """Find duplicate vertex ids, with their ``copies``, ``variants`` and first occurrence."""
    vertex_keys = ["vertex_label", "vertex_id"]
    vertices = parse_vertices(vertex_lines).filter(col("vertex_id") != "")
    first_occurrence = F.min(struct("file_name", "line_no"))
    candidates = (
        flag_possible_duplicates(vertices, vertex_keys)
        .filter("may_repeat")
        .groupBy(*vertex_keys)
    )
    report = candidates.agg(
        count("*").alias("copies"),
        count_distinct("line").alias("variants"),
        first_occurrence["file_name"].alias("first_file"),
        first_occurrence["line_no"].alias("first_line_no"),
    )
    return report.filter(col("copies") > 1)


def id_spelling_conflicts(edge_lines: DataFrame) -> DataFrame:
    """Find endpoint ids with inconsistent zero padding, such as ``7`` and ``007``, per vertex label.

    Every conflict involves a zero-padded variant, so only ids that have one are shuffled.
    """
    line = col("line")
    vertex_id = col("vertex_id")
    id_keys = ["vertex_label", "canonical_id"]
    is_padded = vertex_id.startswith("0") & is_digits(vertex_id)
    canonical_id = when(is_padded, regexp_replace(vertex_id, "^0+(?=.)", "")).otherwise(
        vertex_id
    )

    def parse_endpoints(lines: DataFrame) -> DataFrame:
        return _labelled_endpoints(parse_well_formed_edges(lines)).withColumn(
            "canonical_id", canonical_id
        )

    candidate_lines = edge_lines.filter(
        line.startswith("0") | line.contains(f"{FIELD_SEPARATOR}0")
    )
    padded_ids = (
        parse_endpoints(candidate_lines).filter(is_padded).select(*id_keys).distinct()
    )
    by_id = lookup_join(
        parse_endpoints(edge_lines), padded_ids, id_keys, "left_semi"
    ).groupBy(*id_keys)
    report = by_id.agg(
        sort_array(collect_set(vertex_id)).alias("spellings"), count("*").alias("uses")
    )
    return report.filter(size("spellings") > 1)
