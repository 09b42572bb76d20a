"""Read and parse edge shards into string or typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, get, size, when

from edgeloom.catalog import (
    FIELD_SEPARATOR,
    RELATIONS,
    TIME_PROPERTIES,
    YEAR_PROPERTIES,
    Relation,
    Relations,
    resolve_relations,
)
from edgeloom.functions.fields import null_if_empty, split_fields
from edgeloom.functions.relations import relation_width
from edgeloom.functions.values import parse_id, parse_time, parse_year
from edgeloom.operators.edges import drop_header_rows
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.quarantine import OnMalformed, filter_accepted, handle_malformed
from edgeloom.sources.text import filter_shard_lines, read_lines, require_shards

TYPED_EDGE_COLUMNS = ("relation", "src", "dst", "created_at", "edge_year")


def edge_lines(lines: DataFrame, relations: Relations = RELATIONS) -> DataFrame:
    """Select lines starting with a digit from the relations' shards and add ``relation``."""
    shard_sets = [relation.shards for relation in resolve_relations(relations)]
    return filter_shard_lines(drop_header_rows(lines), shard_sets, "relation")


def parse_edges(lines: DataFrame, relations: Relations = RELATIONS) -> DataFrame:
    """Add raw ``src``, ``dst`` and ``prop`` columns, and a ``reason`` if the field count is wrong.

    ``prop`` holds everything after the second field, and is null for two-field relations.
    """
    relations = resolve_relations(relations)
    fields_df = with_columns_no_pushdown(
        edge_lines(lines, relations), {"fields": split_fields(col("line"))}
    )
    num_fields = size("fields")
    max_fields = max(relation.width for relation in relations)
    joined_props = array_join(F.slice("fields", 3, max_fields - 2), FIELD_SEPARATOR)
    parsed_cols = {
        "src": get("fields", 0),
        "dst": get("fields", 1),
        "prop": when(num_fields > 3, joined_props).otherwise(get("fields", 2)),
        "reason": when(num_fields != relation_width(relations), "wrong_width"),
    }
    return fields_df.withColumns(parsed_cols).drop("fields")


def parse_well_formed_edges(
    lines: DataFrame, relations: Relations = RELATIONS
) -> DataFrame:
    """Apply ``parse_edges`` and drop lines with the wrong field count."""
    return filter_accepted(parse_edges(lines, relations))


def text_edge_columns() -> list[Column]:
    """Return the ``src``, ``dst`` and ``prop`` columns with empty strings converted to null."""
    return [null_if_empty(col(name)).alias(name) for name in ("src", "dst", "prop")]


def parse_typed_edges(lines: DataFrame, relations: Relations = RELATIONS) -> DataFrame:
    """Add typed ``src``, ``dst``, ``created_at`` and ``edge_year``, and a ``reason`` if invalid."""
    relations = resolve_relations(relations)
    prop = col("prop")
    typed_df = with_columns_no_pushdown(
        parse_edges(lines, relations),
        {
            "src": parse_id(col("src")),
            "dst": parse_id(col("dst")),
            "created_at": when(
                _has_property(relations, TIME_PROPERTIES), parse_time(prop)
            ),
            "edge_year": when(
                _has_property(relations, YEAR_PROPERTIES), parse_year(prop)
            ),
        },
    )
    is_invalid_prop = (
        (prop != "") & col("created_at").isNull() & col("edge_year").isNull()
    )
    reason = when(col("src").isNull() | col("dst").isNull(), "bad_id").when(
        is_invalid_prop, "bad_property"
    )
    return typed_df.withColumn("reason", coalesce("reason", reason)).drop("prop")


def _has_property(relations: Sequence[Relation], names: Sequence[str]) -> Column:
    return col("relation").isin([r.name for r in relations if r.property_name in names])


def scan_edges(
    spark: SparkSession,
    source: PathLike,
    relations: Relations = RELATIONS,
    typed: bool = False,
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Read the shards of ``relations`` into one DataFrame. Fails if a relation has no shards.

    Returns ``relation``, ``src``, ``dst`` and ``prop`` as strings (so ``007`` and ``7`` differ),
    or ``TYPED_EDGE_COLUMNS`` if ``typed`` is set. Headers are detected by content, so a headerless
    shard does not lose its first edge.
    """
    relations = resolve_relations(relations)
    shard_sets = [relation.shards for relation in relations]
    require_shards(Location(spark, source), shard_sets)
    lines = read_lines(spark, source, shard_sets)
    if typed:
        return handle_malformed(
            parse_typed_edges(lines, relations), on_malformed
        ).select(*TYPED_EDGE_COLUMNS)
    edges = handle_malformed(parse_edges(lines, relations), on_malformed)
    return edges.select("relation", *text_edge_columns())
