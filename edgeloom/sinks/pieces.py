"""Write, list and concatenate part files.

On file systems with zero-copy concatenation, such as HDFS, many tasks can write parts of one text
file. Elsewhere, and for Parquet, one task writes each file, though sorting may still be parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from edgeloom.runtime.files import Location, unique_name
from edgeloom.runtime.session import child_session


def write_part_files(
    df: DataFrame, folder: Location, file_format: str, *partition_by: str
) -> None:
    """Write one file per task and partition, with text uncompressed, overriding cluster config."""
    format_options = {"compression": "none"} if file_format == "text" else {}
    writer = df.write.options(maxRecordsPerFile=0, **format_options).partitionBy(
        *partition_by
    )
    writer.save(str(folder), file_format)


def list_task_files(folder: Location) -> dict[int, Location]:
    """Return the non-empty part files in ``folder``, keyed by task number."""
    return {
        int(name.split("-")[1]): folder / name
        for name, size in folder.file_sizes().items()
        if name.startswith("part-") and size
    }


def join_pieces(pieces: Sequence[Location]) -> Location:
    """Concatenate staged part files. Multiple parts require ``can_concatenate`` support."""
    if len(pieces) == 1:
        return pieces[0]
    # Some file systems append to the target and others replace it; an empty target works for both.
    target = pieces[0].parent / unique_name("joined")
    target.write_text()
    target.concatenate(
        [part.move_to(target.parent / unique_name("piece")) for part in pieces]
    )
    return target


def copy_as_text(pieces: Sequence[Location]) -> Location:
    """Stream the ``line`` rows of staged Parquet parts, in order, into one staged text file."""
    no_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2**60,
        "spark.sql.files.minPartitionNum": 1,
    }
    spark = child_session(pieces[0].spark, no_split_conf)
    folder = pieces[0].parent / unique_name("text")
    part_dfs = [
        spark.read.schema("line string").parquet(p.for_reading).coalesce(1)
        for p in pieces
    ]
    write_part_files(reduce(DataFrame.union, part_dfs).coalesce(1), folder, "text")
    (file,) = list_task_files(folder).values()
    return file
