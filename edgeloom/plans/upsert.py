"""Upsert a delivery into versioned tables.

``init_*`` writes the first version of a table and ``upsert_*`` or ``append_*`` commits the next,
so an interrupted job leaves either the old version or the new one. Merging the same delivery again
leaves the data values unchanged. Rejected lines go to the new version's ``_quarantine`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    size,
    struct,
    when,
)

from edgeloom.catalog import DATED_RELATIONS, PERSON_COLUMNS
from edgeloom.functions.values import parse_id
from edgeloom.operators.edges import drop_null_ends
from edgeloom.operators.properties import collect_property
from edgeloom.sinks.quarantine import (
    filter_accepted,
    get_malformed_policy,
    handle_malformed,
)
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources.edges import parse_typed_edges
from edgeloom.sources.properties import parse_properties
from edgeloom.sources.vertices import parse_persons

_EDGE_KEY = ("relation", "src", "dst")
_LINE_POSITION_COLUMNS = ("file_name", "line_no")
_PROPERTY_LIST_KEY = ["property", "person_id"]
_PERSON_VALUE_COLUMNS = [column for column in PERSON_COLUMNS if column != "person_id"]


def _commit(table: VersionedTable, merged: DataFrame, incoming: DataFrame) -> None:
    with table.writing() as version:
        merged.write.parquet(str(version))
        handle_malformed(incoming, get_malformed_policy(version))


def init_dated_edges(table: VersionedTable, dated_edges: DataFrame) -> None:
    """Write one row per edge key with its earliest timestamp, dropping null endpoints."""
    by_edge = drop_null_ends(dated_edges).groupBy(*_EDGE_KEY)
    table.write(by_edge.agg(F.min("created_at").alias("created_at")))


def upsert_dated_edges(table: VersionedTable, edge_lines: DataFrame) -> None:
    """Upsert incoming likes and memberships, keeping the earliest timestamp per edge key.

    ``outcome`` records whether this merge ``inserted``, ``updated`` or ``kept`` the edge.
    """
    incoming = parse_typed_edges(edge_lines, DATED_RELATIONS)
    created_at = col("created_at")
    stored = col("stored")
    existing, updates = (
        df.select(*_EDGE_KEY, created_at, lit(is_stored).alias("stored"))
        for df, is_stored in ((table.read(), True), (filter_accepted(incoming), False))
    )
    min_created_at = F.min(created_at)
    outcome = (
        when(~bool_or(stored), "inserted")
        .when(min_created_at.eqNullSafe(F.min(when(stored, created_at))), "kept")
        .otherwise("updated")
    )
    by_edge = existing.unionByName(updates).groupBy(*_EDGE_KEY)
    _commit(
        table,
        by_edge.agg(min_created_at.alias("created_at"), outcome.alias("outcome")),
        incoming,
    )


def init_persons(table: VersionedTable, persons: DataFrame) -> None:
    """Write the latest row per id by ``created_at``; ties go to the greatest remaining columns."""
    ranking = struct(
        "created_at", *(c for c in _PERSON_VALUE_COLUMNS if c != "created_at")
    )
    deduplicated = persons.groupBy("person_id").agg(F.max(ranking).alias("row"))
    table.write(deduplicated.select("person_id", "row.*").select(*PERSON_COLUMNS))


def upsert_persons(table: VersionedTable, vertex_lines: DataFrame) -> None:
    """Upsert incoming persons. The last line per id replaces the whole stored row, nulls included.

    ``outcome`` records whether this merge ``inserted``, ``replaced`` or ``kept`` the person.
    """
    incoming = parse_persons(vertex_lines)
    row = struct(*_PERSON_VALUE_COLUMNS)
    last_row = max_by(row, struct(*_LINE_POSITION_COLUMNS))
    updates = filter_accepted(incoming).groupBy("person_id").agg(last_row.alias("new"))
    joined = (
        table.read()
        .select("person_id", row.alias("old"))
        .join(updates, "person_id", "full")
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    merged = joined.withColumns({"row": coalesce("new", "old"), "outcome": outcome})
    _commit(table, merged.select("person_id", "row.*", "outcome"), incoming)


def init_property_lists(table: VersionedTable, property_values: DataFrame) -> None:
    """Write each person's non-empty ``stored_property_values`` as deduplicated lists."""
    valid_values = property_values.filter(
        col("person_id").isNotNull() & (col("val") != "")
    )
    table.write(
        collect_property(
            valid_values, _PROPERTY_LIST_KEY, "val", ["ord"], distinct=True
        )
    )


def append_property_lists(table: VersionedTable, property_lines: DataFrame) -> None:
    """Append values not already in each list. ``added`` counts those appended by this merge."""
    incoming = parse_properties(property_lines).withColumn(
        "person_id", parse_id(col("vertex_id"))
    )
    reason = when(col("person_id").isNull(), "bad_id").when(
        col("val") == "", "empty_value"
    )
    incoming = incoming.withColumn("reason", coalesce("reason", reason))
    updates = collect_property(
        filter_accepted(incoming),
        _PROPERTY_LIST_KEY,
        "val",
        _LINE_POSITION_COLUMNS,
        distinct=True,
    )

    joined = (
        table.read()
        .select(*_PROPERTY_LIST_KEY, col("vals").alias("old"))
        .join(updates, _PROPERTY_LIST_KEY, "full")
    )
    existing_values = coalesce("old", array())
    merged_values = array_union(existing_values, coalesce("vals", array()))
    added_count = (size(merged_values) - size(existing_values)).cast("bigint")
    _commit(
        table,
        joined.select(
            *_PROPERTY_LIST_KEY, merged_values.alias("vals"), added_count.alias("added")
        ),
        incoming,
    )
