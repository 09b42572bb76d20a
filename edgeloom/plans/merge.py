"""Appending list properties to vertex shards, as a distributed join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when

from edgeloom.catalog import PERSON_PROPERTIES, ListProperty, vertex_shards
from edgeloom.errors import OutputExistsError
from edgeloom.operators.properties import append_lists
from edgeloom.runtime.files import COMPLETE_MARKER, Location, PathLike, move_files
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.quarantine import (
    QUARANTINE_FOLDER,
    filter_accepted,
    get_malformed_policy,
    filter_rejected,
    handle_malformed,
)
from edgeloom.sinks.shards import write_vertex_shards
from edgeloom.sources.properties import parse_properties
from edgeloom.sources.text import read_numbered_lines, require_shards
from edgeloom.sources.vertices import vertex_lines


def merge_vertex_properties(
    spark: SparkSession,
    source: PathLike,
    out: PathLike,
    label: str = "person",
    properties: Sequence[ListProperty] = PERSON_PROPERTIES,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> Location:
    """Copy each shard of ``label`` to ``out`` with one ``;``-joined field per property appended.

    File names, line order and the lines themselves stay. Values keep their order of delivery and
    those of no vertex vanish. Nothing is written if the label or a property has no shard.
    Malformed lines go to ``<out>/_quarantine``, or fail the job if ``strict``.

    ``overwrite`` replaces an earlier result once the new one is ready, and keeps the old files
    under ``<out>/_superseded``.
    """
    source, out = Location(spark, source), Location(spark, out)
    if out.same_as(source):
        raise ValueError("the output folder must not be the source folder")
    shards = vertex_shards(label)
    property_shards = [p.shards for p in properties]
    sizes = require_shards(source, [shards, *property_shards])[label]
    earlier = [
        name
        for name in out.names()
        if shards.matches(name) or name == QUARANTINE_FOLDER
    ]
    if earlier and not overwrite:
        raise OutputExistsError(f"{out} already has {earlier[0]}")

    lines, value_lines = run_concurrently(
        spark,
        lambda: read_numbered_lines(spark, source, [shards]),
        lambda: read_numbered_lines(spark, source, property_shards),
    )
    unreadable = (col("line_no") > 1) & ~is_valid_utf8("line")
    vertices = vertex_lines(lines, [label]).withColumn(
        "reason", when(unreadable, "invalid_utf8")
    )
    values = parse_properties(value_lines, properties)
    names = [p.name for p in properties]

    with out.staging() as staging:
        handle_malformed(
            filter_rejected(vertices).unionByName(filter_rejected(values)),
            get_malformed_policy(staging, strict),
        )
        merged = append_lists(filter_accepted(vertices), filter_accepted(values), names)
        write_vertex_shards(merged, staging, names)
        for empty_shard in sizes.keys() - staging.names():
            (staging / empty_shard).write_text()
        for name in [COMPLETE_MARKER, *earlier]:
            (out / name).set_aside()
        move_files((staging / name, out / name) for name in staging.names())
    out.mark_complete()
    return out
