"""Readers for stored indexes. Row order comes from the files as written, never from a sort."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from edgeloom.functions.fields import first_field, second_field, starts_with_digit
from edgeloom.runtime.files import Location
from edgeloom.sources.runs import SPLIT_KEY, number_runs, summarize_splits
from edgeloom.sources.text import as_lines, source_split


def _scan_index_files(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Read index lines with their ``SPLIT_KEY`` columns. The folder name gives the relation."""
    relative_path = substring_index("_metadata.file_path", "/", -2)
    relation = substring_index(relative_path, "/", 1).alias("relation")
    return as_lines(
        spark.read.text([f.for_reading for f in folders]), relation, source_split()
    )


def _is_edge() -> Column:
    """Match edge lines, whose source id is the first or second field and starts with a digit."""
    line = col("line")
    return starts_with_digit(line) | starts_with_digit(second_field(line))


def _with_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("key", when(_is_edge(), first_field(col("line"))))


def read_index_lines(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Read ``relation`` and ``line`` for every edge in text index folders, in one plain scan."""
    return (
        _scan_index_files(spark, folders).filter(_is_edge()).select("relation", "line")
    )


def read_index(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Read index edge lines with ``run_no``, which numbers runs of consecutive equal keys.

    Runs are numbered from 1 within each relation, across its files in name order.
    """
    return number_runs(_with_key(_scan_index_files(spark, folders))).select(
        "relation", "run_no", "line"
    )


def index_runs(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Return one row per ``relation`` and ``run_no`` with its ``key``, ``edges`` and ``bytes``.

    ``edges_before`` and ``bytes_before`` are the run's start offsets. Byte counts include line
    terminators and exclude headers.
    """
    sizes_df = _with_key(_scan_index_files(spark, folders)).select(
        *SPLIT_KEY,
        "key",
        lit(1).alias("edges"),
        (octet_length("line") + 1).alias("bytes"),
    )
    sum_cols = ["edges", "bytes"]
    return (
        number_runs(sizes_df, sum_cols)
        .groupBy("relation", "run_no", "key")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(
                expr(f"min({name}_so_far - {name}) AS {name}_before")
                for name in sum_cols
            ),
        )
    )


def inspect_index(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Compute statistics for each relation that has files, in one scan without shuffling lines.

    ``header`` is the first line shared by all files, or null if they differ. ``order_faults``
    counts positions where a key decreases or spans files. The other columns are ``edges``,
    ``runs``, ``longest_run`` (in lines), ``first_key``, ``last_key`` and ``edge_bytes``
    (including line terminators).
    """
    lines = _with_key(_scan_index_files(spark, folders)).withColumns(
        {"bytes": octet_length("line") + 1, "header": when(isnull("key"), col("line"))}
    )
    splits, first_lines = summarize_splits(lines.drop("line"), ["bytes"])
    headers_match = (count("header") == count("*")) & (
        F.min("header") == F.max("header")
    )
    headers_df = first_lines.groupBy("relation").agg(
        when(headers_match, F.min("header")).alias("header")
    )

    first_key = col("first_key")
    prev_key = col("previous_key")
    split_order = struct(*SPLIT_KEY)
    spans_files = (first_key == prev_key) & (col("file_name") != col("previous_file"))
    stats_df = (
        _extend_first_run(splits)
        .groupBy("relation")
        .agg(
            F.sum("lines").alias("edges"),
            (F.sum("runs") - count_if(first_key == prev_key)).alias("runs"),
            F.max(greatest("longest_run", "first_run")).alias("longest_run"),
            min_by(first_key, split_order).alias("first_key"),
            max_by("last_key", split_order).alias("last_key"),
            F.sum("bytes").alias("edge_bytes"),
            (F.sum("descents") + count_if((first_key < prev_key) | spans_files)).alias(
                "order_faults"
            ),
        )
    )
    return headers_df.join(stats_df, "relation", "left").fillna(0)


def _extend_first_run(splits: DataFrame) -> DataFrame:
    """Extend each split's ``first_run`` length to include that run's lines in preceding splits."""
    window = Window.partitionBy("relation").orderBy("file_name", "split")
    continues_run = col("first_key").eqNullSafe(col("previous_key"))
    end = col("end")
    last_run_start = when(~continues_run | (col("runs") > 1), end - col("last_run"))
    run_start = F.max(last_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = when(continues_run, end - col("lines") - run_start).otherwise(0)
    offsets_df = splits.withColumn("end", F.sum("lines").over(window))
    return offsets_df.withColumn("first_run", col("first_run") + preceding_count)


def describe_index(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Return the index manifest: the ``inspect_index`` statistics without ``order_faults``."""
    return inspect_index(spark, folders).drop("order_faults")


def read_columnar_index(
    root: Location, schema: StructType | str, key_col: str
) -> DataFrame:
    """Read a Parquet index and add ``run_no``, which numbers each relation's runs of equal keys."""
    index_df = root.spark.read.schema(schema).parquet(
        root.for_reading, recursiveFileLookup=True
    )
    with_split_df = index_df.select("*", "_metadata.file_name", source_split())
    numbered_df = number_runs(with_split_df.withColumnRenamed(key_col, "key"))
    return numbered_df.withColumnRenamed("key", key_col).select(
        *index_df.columns, "run_no"
    )
