"""Read a flat folder of text shards as one row per line. Large files are read in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from edgeloom.catalog import ShardSet
from edgeloom.errors import MissingInputError
from edgeloom.functions.relations import table_of_file
from edgeloom.operators.joins import lookup_join
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import store
from edgeloom.runtime.session import small_task_session


def require_shards(
    folder: Location, shard_sets: Sequence[ShardSet]
) -> dict[str, dict[str, int]]:
    """Return the file names and sizes of each shard set. Raise if a set has no files."""
    sizes = folder.file_sizes()
    files_by_table = {
        shards.name: {
            name: size for name, size in sizes.items() if shards.matches(name)
        }
        for shards in shard_sets
    }
    if missing := [table for table, files in files_by_table.items() if not files]:
        raise MissingInputError(f"{folder} has no shards of {', '.join(missing)}")
    return files_by_table


def session_for_text(spark: SparkSession, folder: PathLike) -> SparkSession:
    """Return a ``small_task_session`` sized to shuffle all lines in ``folder``."""
    return small_task_session(spark, sum(Location(spark, folder).file_sizes().values()))


def shard_filter(shard_sets: Sequence[ShardSet]) -> str:
    """Build a ``pathGlobFilter`` so that the files of other tables are not opened."""
    return "{" + ",".join(shards.glob for shards in shard_sets) + "}"


def source_file_name() -> Column:
    """Return the decoded name of the row's source file. Spark reports it URI-encoded."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def source_split() -> Column:
    """Return the start offset of the row's file split as ``split``. A task reads a split in order."""
    return col("_metadata.file_block_start").alias("split")


def as_lines(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``file_name``, ``line`` and ``extra_columns`` from a batch or streaming text source."""
    return text_df.select(
        source_file_name(), col("value").alias("line"), *extra_columns
    )


def _scan_text_files(
    spark: SparkSession, folder: PathLike, shard_sets: Sequence[ShardSet]
) -> DataFrame:
    glob = shard_filter(shard_sets) if shard_sets else None
    return spark.read.text(Location(spark, folder).for_reading, pathGlobFilter=glob)


def read_lines(
    spark: SparkSession, folder: PathLike, shard_sets: Sequence[ShardSet] = ()
) -> DataFrame:
    """Read ``file_name`` and ``line`` from files matching the ``shard_sets`` globs (default: all)."""
    return as_lines(_scan_text_files(spark, folder, shard_sets))


def read_numbered_lines(
    spark: SparkSession,
    folder: PathLike,
    shard_sets: Sequence[ShardSet] = (),
    headers: bool = False,
) -> DataFrame:
    """Like ``read_lines``, with a 1-based ``line_no`` and optionally the file's first line as ``header``.

    The text is scanned once and materialized with each line's position in its task. A running sum
    over one row per split then converts positions to line numbers, so the lines are never shuffled
    and later reads of the result use the columnar copy.
    """
    position = monotonically_increasing_id().alias("position")
    lines = store(
        as_lines(_scan_text_files(spark, folder, shard_sets), source_split(), position)
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    last_position = col("last")
    aggregates = [count("*").alias("lines"), F.max("position").alias("last")]
    window_columns = [(F.sum("lines").over(file_window) - last_position).alias("shift")]
    if headers:
        first_split_line = when(col("split") == 0, col("line"))
        aggregates.append(min_by(first_split_line, "position").alias("first_line"))
        window_columns.append(first("first_line").over(file_window).alias("header"))
    split_key = ["file_name", "split"]
    splits = (
        lines.groupBy(*split_key).agg(*aggregates).select(*split_key, *window_columns)
    )

    line_no = (col("position") + col("shift")).alias("line_no")
    numbered = lookup_join(lines, splits, split_key)
    return numbered.select(
        "file_name", line_no, "line", *(["header"] if headers else [])
    )


def filter_shard_lines(
    lines: DataFrame, shard_sets: Sequence[ShardSet], column: str
) -> DataFrame:
    """Keep lines from the files of ``shard_sets``, adding the shard set name as ``column``."""
    return with_columns_no_pushdown(lines, {column: table_of_file(shard_sets)}).filter(
        col(column) != ""
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Add each file's first line to numbered lines as ``header``, unless the column exists."""
    if "header" in lines.columns:
        return lines
    first_lines = lines.filter(col("line_no") == 1)
    headers = first_lines.select("file_name", col("line").alias("header"))
    return lookup_join(lines, headers, "file_name")
