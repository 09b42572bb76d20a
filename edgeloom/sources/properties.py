"""Read list property values from ``id|value`` shards or stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    row_number,
    size,
    split,
    try_element_at,
    when,
)

from edgeloom.catalog import (
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    PERSON_PROPERTIES,
    ListProperty,
    vertex_shards,
)
from edgeloom.functions.constants import lookup_by_name
from edgeloom.functions.fields import (
    drop_trailing_empty_fields,
    has_two_fields,
    split_fields,
)
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.skew import split_hot_keys
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_count
from edgeloom.sinks.quarantine import OnMalformed, handle_malformed
from edgeloom.sources.text import (
    filter_shard_lines,
    read_numbered_lines,
    require_shards,
)
from edgeloom.sources.vertices import parse_vertices


def property_lines(
    lines: DataFrame, properties: Sequence[ListProperty] = PERSON_PROPERTIES
) -> DataFrame:
    """Select all lines from the property shards and add ``property``, ``vertex_id`` and ``val``."""
    names_by_table = {p.table: p.name for p in properties}
    fields = split_fields(col("line"), limit=3)
    return filter_shard_lines(
        lines, [p.shards for p in properties], "property"
    ).withColumns(
        {
            "property": lookup_by_name(col("property"), names_by_table, "string"),
            "vertex_id": get(fields, 0),
            "val": get(fields, 1),
        }
    )


def parse_properties(
    lines: DataFrame, properties: Sequence[ListProperty] = PERSON_PROPERTIES
) -> DataFrame:
    """Apply ``property_lines`` to numbered lines, always skipping each file's first line.

    Sets ``reason`` if a line is not valid UTF-8 or has nothing but separators after its id.
    """
    line = col("line")
    reason = when(~is_valid_utf8(line), "invalid_utf8").when(
        ~has_two_fields(drop_trailing_empty_fields(line)), "too_few_fields"
    )
    values_df = property_lines(lines, properties).filter(col("line_no") > 1)
    return values_df.withColumn("reason", reason)


def read_property_values(
    spark: SparkSession,
    source: PathLike,
    properties: Sequence[ListProperty] = PERSON_PROPERTIES,
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Read raw values with their file name and line number. Fails if a property has no shards."""
    shard_sets = [p.shards for p in properties]
    require_shards(Location(spark, source), shard_sets)
    values_df = parse_properties(
        read_numbered_lines(spark, source, shard_sets), properties
    )
    return handle_malformed(values_df, on_malformed).drop("line")


def scan_properties(
    spark: SparkSession,
    source: PathLike,
    properties: Sequence[ListProperty] = PERSON_PROPERTIES,
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Read raw values with ``ord``, their 1-based list position by file name and line number."""
    key_cols = ["property", "vertex_id"]
    order_cols = ["file_name", "line_no"]
    values_df = read_property_values(spark, source, properties, on_malformed)
    non_skewed_df, skewed_df = split_hot_keys(values_df, key_cols)
    window = Window.partitionBy("vertex_id", "property").orderBy(*order_cols)
    numbered_df = non_skewed_df.withColumn(
        "ord", row_number().over(window).cast("bigint")
    )
    if skewed_df is not None:
        skewed_df, count = checkpoint_with_count(skewed_df)
        numbered_df = numbered_df.unionByName(
            number_rows(skewed_df, key_cols, order_cols, "ord", count)
        )
    return numbered_df.select(*key_cols, "ord", "val")


def scan_merged_properties(
    spark: SparkSession,
    source: PathLike,
    label: str = "person",
    properties: Sequence[ListProperty] = PERSON_PROPERTIES,
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Explode the trailing list fields of merged vertex lines into rows with a 1-based ``ord``.

    A line is malformed if it has too few fields or its shard's header does not end with the
    property names. Lists are not escaped, so a value containing the list separator is split.
    """
    shard_sets = [vertex_shards(label)]
    names = [p.name for p in properties]
    require_shards(Location(spark, source), shard_sets)
    lines = parse_vertices(
        read_numbered_lines(spark, source, shard_sets, headers=True), [label]
    )
    fields = split_fields(col("line"))
    header_suffix = FIELD_SEPARATOR.join(["", *names])
    reason = when(~col("header").endswith(header_suffix), "not_merged").when(
        size(fields) <= len(names), "too_few_fields"
    )
    id_cols = ["file_name", "line_no", "vertex_id"]
    indexed_names = enumerate(names, start=-len(names))
    list_cols = [
        try_element_at(fields, lit(index)).alias(name) for index, name in indexed_names
    ]
    merged_df = handle_malformed(
        lines.withColumn("reason", reason), on_malformed
    ).select(*id_cols, *list_cols)
    unpivoted_df = merged_df.unpivot(id_cols, names, "property", "text").filter(
        col("text") != ""
    )
    values = posexplode(split("text", LIST_SEPARATOR)).alias("ord", "val")
    return unpivoted_df.select(*id_cols, "property", values).withColumn(
        "ord", expr("ord + 1L")
    )


def stored_property_values(emails: DataFrame, languages: DataFrame) -> DataFrame:
    """Union both tables as ``property``, ``person_id``, ``ord`` and ``val``, keeping nulls."""

    def to_property_rows(
        df: DataFrame, property_name: str, value_col: str
    ) -> DataFrame:
        value = col(value_col).alias("val")
        return df.select(
            lit(property_name).alias("property"), "person_id", "ord", value
        )

    return to_property_rows(emails, "email", "email").unionByName(
        to_property_rows(languages, "language", "lang")
    )
