"""Rebalance a delivery's uneven shards into evenly sized files for parallel loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    floor,
    format_string,
    lit,
    min_by,
    octet_length,
    row_number,
    when,
)

from edgeloom.catalog import (
    EDGE_SHARDS,
    FIELD_SEPARATOR,
    PERSON_PROPERTIES,
    PROPERTY_SHARDS,
    RELATIONS,
    VERTEX_SHARDS,
)
from edgeloom.functions.constants import lookup_by_name
from edgeloom.functions.fields import starts_with_digit
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.files import Location, PathLike, move_files
from edgeloom.runtime.scratch import store
from edgeloom.runtime.session import rows_per_group
from edgeloom.sinks.shards import write_line_files
from edgeloom.sources.text import (
    filter_shard_lines,
    read_numbered_lines,
    session_for_text,
)

_SHARD_SETS = (*EDGE_SHARDS, *VERTEX_SHARDS, *PROPERTY_SHARDS)
# Headers for edge and property shards. Vertex headers are read from the source files.
_FIXED_HEADERS = {
    **{relation.name: relation.header for relation in RELATIONS},
    **{p.table: f"Person.id{FIELD_SEPARATOR}{p.name}" for p in PERSON_PROPERTIES},
}
_GROUP_KEY = ["stem", "header"]
_BLOCK_KEY = ["file_name", "block"]


def reshard_delivery(
    spark: SparkSession, source: PathLike, out: PathLike, pieces: int = 16
) -> Location:
    """Split each (table, header) group into at most ``pieces`` files of roughly equal byte size.

    Lines stay ordered by source file name, then line number. Output files are named
    ``<table>_<header number>_<piece>.csv``, start with their header, and exceed the target size by
    at most one line. A table with shards but no data lines produces a header-only file. ``out``
    must be new or empty.
    """
    source, out = Location(spark, source), Location(spark, out)
    if out.same_as(source) or pieces < 1:
        raise ValueError("the output needs a folder of its own and at least one piece")
    out.require_empty()
    lines = _read_shards(source)
    with out.staging() as staging:
        write_line_files(
            _assign_output_shards(_filter_data_lines(lines), pieces), staging
        )
        _write_empty_table_shards(lines, source, staging)
        move_files((staging / name, out / name) for name in staging.names())
    out.mark_complete()
    return out


def read_resharded_lines(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read a folder's data lines with their ``seq_no`` and ``piece_no`` per table and header."""
    lines = _read_shards(Location(spark, folder)).filter(col("line_no") > 1)
    group_window = Window.partitionBy(*_GROUP_KEY).orderBy("file_name")
    file_offsets = (
        lines.groupBy(*_GROUP_KEY, "file_name")
        .count()
        .select(
            "file_name",
            (F.sum("count").over(group_window) - col("count")).alias("lines_before"),
            (row_number().over(group_window) - 1).alias("piece_no"),
        )
    )
    seq_no = (col("lines_before") + col("line_no") - 1).alias("seq_no")
    return lookup_join(lines, file_offsets, "file_name").select(
        *_GROUP_KEY, seq_no, "piece_no", "line"
    )


def _read_shards(folder: Location) -> DataFrame:
    spark = session_for_text(folder.spark, folder)
    lines = read_numbered_lines(spark, folder, _SHARD_SETS, headers=True)
    return filter_shard_lines(lines, _SHARD_SETS, "stem")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    is_edge_shard = col("stem").isin([relation.name for relation in RELATIONS])
    is_data = when(is_edge_shard, starts_with_digit(col("line"))).otherwise(
        col("line_no") > 1
    )
    header = coalesce(lookup_by_name(col("stem"), _FIXED_HEADERS, "string"), "header")
    return lines.filter(is_data).withColumn("header", header)


def _assign_output_shards(lines: DataFrame, pieces: int) -> DataFrame:
    """Return rows for ``write_line_files``, assigning lines to shards by starting byte offset.

    Offsets combine a running sum within bounded-size blocks and a running sum of block totals.
    """
    size = col("size")
    block = floor(col("line_no") / rows_per_group(lines.sparkSession))
    sized_lines = lines.withColumns({"size": octet_length("line") + 1, "block": block})
    group_window = Window.partitionBy(*_GROUP_KEY)
    block_offsets = (
        sized_lines.groupBy(*_GROUP_KEY, *_BLOCK_KEY)
        .agg(F.sum(size).alias("size"))
        .select(
            *_BLOCK_KEY,
            (F.sum(size).over(group_window.orderBy(*_BLOCK_KEY)) - size).alias(
                "bytes_before"
            ),
            F.sum(size).over(group_window).alias("group_bytes"),
            (dense_rank().over(Window.partitionBy("stem").orderBy("header")) - 1).alias(
                "group_no"
            ),
        )
    )
    offset_in_block = (
        F.sum(size).over(Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")) - size
    )
    lines_with_offsets = lookup_join(sized_lines, block_offsets, _BLOCK_KEY).withColumn(
        "offset", col("bytes_before") + offset_in_block
    )
    shard_no = expr(f"offset * {pieces} div group_bytes")
    file_name = format_string(
        f"%s_%d_%0{len(str(pieces))}d.csv", "stem", "group_no", shard_no
    )
    assigned_lines = store(
        lines_with_offsets.select(
            file_name.alias("file_name"), "offset", "line", "header"
        )
    )
    headers = assigned_lines.select("file_name", lit(1), "header").distinct()
    data_lines = assigned_lines.select(
        "file_name", (col("offset") + 2).alias("line_no"), "line"
    )
    return data_lines.union(headers)


def _write_empty_table_shards(
    lines: DataFrame, source: Location, out: Location
) -> None:
    source_files = source.names()
    output_files = out.names()
    for shards in _SHARD_SETS:
        if any(map(shards.matches, source_files)) and not any(
            map(shards.matches, output_files)
        ):
            header = _FIXED_HEADERS.get(shards.name)
            if header is None:
                table_lines = lines.filter(col("stem") == shards.name)
                header = table_lines.agg(min_by("header", "file_name")).first()[0]
            (out / f"{shards.name}_0_0.csv").write_text(
                f"{'id' if header is None else header}\n"
            )
