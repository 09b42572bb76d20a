"""Streaming file sources over landing folders, and helpers that replay stored data through them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from edgeloom.catalog import ShardSet
from edgeloom.functions.values import utc_time
from edgeloom.runtime.files import Location, PathLike, move_files
from edgeloom.sinks.shards import write_line_files
from edgeloom.sources.text import as_lines, shard_filter


def watch_shards(
    spark: SparkSession,
    folder: PathLike,
    shard_sets: Sequence[ShardSet],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from shards, or folders of shards, moved into ``folder``."""
    reader = spark.readStream.option("pathGlobFilter", shard_filter(shard_sets))
    return as_lines(
        _configure_file_source(reader, files_per_batch).text(
            Location(spark, folder).for_reading
        )
    )


def watch_table(
    spark: SparkSession,
    folder: PathLike,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files, or folders of Parquet files, moved into ``folder``."""
    reader = _configure_file_source(spark.readStream.schema(schema), files_per_batch)
    return reader.parquet(Location(spark, folder).for_reading)


def _configure_file_source(
    reader: DataStreamReader, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop late shards.
    reader = reader.option("maxFileAge", "36500d")
    # Without this, Spark rereads the whole batch for each file name with a bracket or an asterisk.
    reader = reader.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def replay_shards(
    lines: DataFrame, folder: Location, shard_sets: Sequence[ShardSet], num_batches: int
) -> Iterator[DataFrame]:
    """Replay a table of lines as batches of text files, yielding the stream after each batch."""
    pending = folder / "pending"
    inbox = (folder / "inbox").make_folder()
    write_line_files(lines, pending)
    stream = watch_shards(folder.spark, inbox, shard_sets)
    names = pending.names()
    for batch_index in range(num_batches):
        move_files(
            (pending / name, inbox / name) for name in names[batch_index::num_batches]
        )
        yield stream


def replay_loads(
    table: DataFrame, folder: Location, num_batches: int
) -> Iterator[DataFrame]:
    """Replay a table in ``loaded_at`` order, keeping the rows of one load together."""
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    cutoffs = table.agg(percentile_approx("loaded_at", quantiles, 100)).first()[0] or []
    after_cutoff = [
        (col("loaded_at") > utc_time(cutoff)).cast("int") for cutoff in cutoffs[:-1]
    ]
    return _replay(table, sum(after_cutoff, lit(0)), folder, num_batches)


def replay_lines(
    lines: DataFrame, folder: Location, num_batches: int
) -> Iterator[DataFrame]:
    """Replay a table of lines file by file, in no particular order."""
    return _replay(lines, pmod(xxhash64("file_name"), num_batches), folder, num_batches)


def _replay(
    table: DataFrame, batch_column: Column, folder: Location, num_batches: int
) -> Iterator[DataFrame]:
    pending = folder / "pending"
    inbox = (folder / "inbox").make_folder()
    table.withColumn("instalment", batch_column).write.partitionBy(
        "instalment"
    ).parquet(str(pending))
    stream = watch_table(folder.spark, inbox, table.schema)
    for batch_index in range(num_batches):
        if (partition_dir := pending / f"instalment={batch_index}").exists():
            partition_dir.move_to(inbox / str(batch_index))
        yield stream
