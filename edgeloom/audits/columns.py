"""Column profiling for delivered vertex shards, used to choose the schema for a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)

from edgeloom.functions.fields import split_fields
from edgeloom.functions.values import parse_date, parse_id, parse_time
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.sources.text import with_headers
from edgeloom.sources.vertices import vertex_lines

_VALUE_TYPES = ("empty", "integer", "date", "time", "text")
_COLUMN_KEYS = ["vertex_label", "column_name"]


def profile_vertex_columns(lines: DataFrame) -> DataFrame:
    """Profile the presence, value types, cardinality and size of each column per vertex label.

    Only numbered lines with the same field count as their header are included, and a duplicated
    column name uses its first position. Rows count as ``absent_rows`` if their header lacks the
    column, and otherwise as empty, integer, date, time or text. Values are pre-aggregated before
    the shuffle, and each distinct value is parsed once.
    """
    fields = {"names": split_fields(col("header")), "values": split_fields(col("line"))}
    split_lines = with_columns_no_pushdown(vertex_lines(with_headers(lines)), fields)
    valid_lines = split_lines.filter(size("names") == size("values"))
    cells = valid_lines.select("*", posexplode("names").alias("place", "column_name"))
    is_first = array_position("names", col("column_name")) == col("place") + 1
    # Header cells get a null value. ``leading`` counts each line once, at its first field.
    value = when(col("line_no") > 1, get("values", "place")).alias("value")
    value_counts = (
        cells.filter(is_first)
        .groupBy(*_COLUMN_KEYS, value)
        .agg(count("*").alias("rows"), count_if(col("place") == 0).alias("leading"))
    )

    value, row_count = col("value"), col("rows")
    value_type = (
        when(value.isNull(), "header")
        .when(value == "", "empty")
        .when(parse_id(value).isNotNull(), "integer")
        .when(parse_date(value).isNotNull(), "date")
        .when(parse_time(value).isNotNull(), "time")
        .otherwise("text")
    )
    type_counts = {
        k: F.sum(when(col("kind") == k, row_count).otherwise(0))
        for k in ("header", *_VALUE_TYPES)
    }
    profile = (
        with_columns_no_pushdown(value_counts, {"kind": value_type})
        .groupBy(*_COLUMN_KEYS)
        .agg(
            type_counts["header"].alias("shards"),
            F.sum(when(value.isNotNull(), col("leading")).otherwise(0)).alias(
                "absent_rows"
            ),
            *(type_counts[k].alias(f"{k}_rows") for k in _VALUE_TYPES),
            count_if(value != "").alias("distinct_values"),
            coalesce(F.max(octet_length(value)), lit(0))
            .cast("bigint")
            .alias("max_bytes"),
        )
    )
    label_row_count = F.sum("absent_rows").over(Window.partitionBy("vertex_label"))
    return profile.withColumn(
        "absent_rows", label_row_count - sum(col(f"{k}_rows") for k in _VALUE_TYPES)
    )
