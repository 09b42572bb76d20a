"""Catalog lookups as column expressions over the ``file_name`` and ``relation`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, get, regexp_extract, when

from edgeloom.catalog import RELATIONS, Relation, ShardSet
from edgeloom.functions.constants import constant, lookup_by_name


def table_of_file(shard_sets: Sequence[ShardSet]) -> Column:
    """Return the longest shard set name that matches ``file_name``, or "" if none matches."""
    longest_first = sorted(shard_sets, key=lambda shards: -len(shards.name))
    # This runs for every line, so the pattern matches only the name when the suffix is just .csv.
    names = "|".join(
        rf"{s.name}(?={s.ending}\z)" if s.numbered else s.name for s in longest_first
    )
    table_name = regexp_extract("file_name", rf"\A(?:{names})", 0)
    return when(col("file_name").endswith(".csv"), table_name).otherwise("")


def relation_width(relations: Sequence[Relation] = RELATIONS) -> Column:
    return lookup_by_name(col("relation"), {r.name: r.width for r in relations}, "int")


def relation_header(relations: Sequence[Relation] = RELATIONS) -> Column:
    return lookup_by_name(
        col("relation"), {r.name: r.header for r in relations}, "string"
    )


def endpoint_label(side: str, relations: Sequence[Relation] = RELATIONS) -> Column:
    """Return the vertex label of the ``src`` or ``dst`` endpoint of the row's relation."""
    return lookup_by_name(
        col("relation"), {r.name: r.label(side) for r in relations}, "string"
    )


def relation_no(relations: Sequence[Relation] = RELATIONS) -> Column:
    """Return the relation's index in ``relations``, or null. Cheaper to shuffle than the name."""
    index_by_name = {relation.name: i for i, relation in enumerate(relations)}
    return lookup_by_name(col("relation"), index_by_name, "int")


def lookup_by_relation_no(values: Sequence[object], value_type: str) -> Column:
    """Return ``values[relation_no]`` for each row. ``values`` has one entry per relation."""
    return get(constant(list(values), f"array<{value_type}>"), col("relation_no"))
