"""Read and parse vertex shards, each of which has its own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, isnull, when

from edgeloom.catalog import PERSON_COLUMNS, VERTEX_LABELS, vertex_shards
from edgeloom.functions.fields import (
    count_fields,
    first_field,
    null_if_empty,
    split_fields,
)
from edgeloom.functions.values import parse_date, parse_id, parse_time
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.quarantine import OnMalformed, handle_malformed
from edgeloom.sources.text import (
    filter_shard_lines,
    read_numbered_lines,
    require_shards,
    with_headers,
)


def vertex_lines(lines: DataFrame, labels: Sequence[str] = VERTEX_LABELS) -> DataFrame:
    """Select the labels' shard lines, including headers, and add ``vertex_label`` and ``vertex_id``."""
    labelled = filter_shard_lines(
        lines, [vertex_shards(label) for label in labels], "vertex_label"
    )
    return labelled.withColumn("vertex_id", first_field(col("line")))


def parse_vertices(
    lines: DataFrame, labels: Sequence[str] = VERTEX_LABELS
) -> DataFrame:
    """Apply ``vertex_lines`` to numbered lines, always dropping each file's first line."""
    return vertex_lines(lines, labels).filter(col("line_no") > 1)


def parse_persons(lines: DataFrame) -> DataFrame:
    """Add the typed ``PERSON_COLUMNS`` to numbered lines, locating fields by each shard's header.

    Missing, empty or invalid values become null. A line gets a rejection ``reason`` if its field
    count differs from its header's or its first field is not a numeric id.
    """
    line, header = col("line"), col("header")
    fields = split_fields(line)
    field_names = split_fields(header)
    columns = {
        column: null_if_empty(
            get(fields, array_position(field_names, field_name).cast("int") - 1)
        )
        for column, field_name in PERSON_COLUMNS.items()
    }
    columns["person_id"] = parse_id(col("vertex_id"))
    wrong_width = count_fields(line) != count_fields(header)
    return with_columns_no_pushdown(
        parse_vertices(with_headers(lines), ["person"]), columns
    ).withColumns(
        {
            "birthday": parse_date(col("birthday")),
            "created_at": parse_time(col("created_at")),
            "reason": when(wrong_width, "wrong_width").when(
                isnull("person_id"), "bad_id"
            ),
        }
    )


def _read_vertex_shards(
    spark: SparkSession, source: PathLike, labels: Sequence[str]
) -> DataFrame:
    shard_sets = [vertex_shards(label) for label in labels]
    require_shards(Location(spark, source), shard_sets)
    return read_numbered_lines(spark, source, shard_sets, headers=True)


def scan_vertices(
    spark: SparkSession, source: PathLike, labels: Sequence[str] = VERTEX_LABELS
) -> DataFrame:
    """Read each raw vertex line with its label, file name, line number, id and shard header."""
    vertices = parse_vertices(_read_vertex_shards(spark, source, labels), labels)
    return vertices.select(
        "vertex_label", "file_name", "line_no", "vertex_id", "line", "header"
    )


def scan_persons(
    spark: SparkSession, source: PathLike, on_malformed: OnMalformed = "error"
) -> DataFrame:
    """Read the person shards into one typed table, even if their headers differ."""
    persons = parse_persons(_read_vertex_shards(spark, source, ["person"]))
    return handle_malformed(persons, on_malformed).select(*PERSON_COLUMNS)
