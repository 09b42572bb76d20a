"""Archive a delivery as tables with one row per line, and restore its files from those tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgeloom.catalog import EDGE_SHARDS, PROPERTY_SHARDS, VERTEX_SHARDS, ShardSet
from edgeloom.functions.relations import table_of_file
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.runtime.session import bind_to_small_task_session, small_task_session
from edgeloom.sinks.shards import write_line_files
from edgeloom.sinks.tables import write_table
from edgeloom.sources.tables import load_tables
from edgeloom.sources.text import read_numbered_lines

# Maps each archive table to the shard sets it stores.
ARCHIVED_SHARDS = {
    "edge_lines": EDGE_SHARDS,
    "vertex_lines": VERTEX_SHARDS,
    "property_lines": PROPERTY_SHARDS,
}


def archive_delivery(spark: SparkSession, source: PathLike, data_dir: PathLike) -> None:
    """Write the shards in ``source`` to ``data_dir`` as the tables in ``ARCHIVED_SHARDS``."""
    for name, shard_sets in ARCHIVED_SHARDS.items():
        write_table(
            read_numbered_lines(spark, source, shard_sets), f"{data_dir}/{name}.parquet"
        )


def unpack_delivery(
    spark: SparkSession,
    data_dir: PathLike,
    table_names: Sequence[str] = tuple(ARCHIVED_SHARDS),
    shard_sets: Sequence[ShardSet] = (),
) -> Location:
    """Restore archived line tables to a flat folder of text shards in scratch space.

    Pass ``shard_sets`` to restore only the files a job needs. Empty files have no rows in the
    archive, so a shard set with no rows is restored as a single empty shard.
    """
    out = scratch_folder(spark, "delivery")
    tables = load_tables(small_task_session(spark), data_dir, *table_names)
    lines = bind_to_small_task_session(reduce(DataFrame.unionByName, tables))
    write_line_files(
        lines.filter(table_of_file(shard_sets) != "") if shard_sets else lines, out
    )
    restored_files = out.names()
    for shards in shard_sets or [
        shards for name in table_names for shards in ARCHIVED_SHARDS[name]
    ]:
        if not any(map(shards.matches, restored_files)):
            (out / f"{shards.name}_0_0.csv").write_text()
    return out
