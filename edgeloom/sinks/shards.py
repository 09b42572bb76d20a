"""Write text shards with the file names and headers that downstream readers expect."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    when,
)

from edgeloom.catalog import FIELD_SEPARATOR, RELATIONS, Relation
from edgeloom.runtime.files import Location, PathLike, move_files
from edgeloom.runtime.session import rows_per_task
from edgeloom.sinks.pieces import join_pieces, list_task_files, write_part_files

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1
# Parts are hash-partitioned across tasks, so each task needs several to balance the load.
_PARTS_PER_TASK = 4


def write_line_files(lines: DataFrame, output_dir: PathLike) -> None:
    """Write each ``line`` to the file named by ``file_name``, ordered by ``line_no``.

    Runs as a single job. Large files are written by multiple tasks if the file system supports
    native concatenation. Existing files are never overwritten.
    """
    output_dir = Location(lines.sparkSession, output_dir)
    line = col("line")
    # Readers strip one leading BOM, so prepend another to preserve a BOM that is part of the data.
    starts_with_bom = (col("line_no") == 1) & line.startswith(_BYTE_ORDER_MARK)
    text = when(starts_with_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    part_no = floor(col("line_no") * _PARTS_PER_TASK / rows_per_task(output_dir.spark))
    part_no = part_no if output_dir.can_concatenate() else lit(0)
    part_key = concat_ws("-", part_no.cast("string"), "file_name")
    parts_df = lines.select(
        part_key.alias("piece"), "line_no", text.alias("line")
    ).repartition("piece")
    sorted_df = parts_df.sortWithinPartitions("piece", "line_no").drop("line_no")

    with output_dir.staging() as staging:
        files: dict[str, dict[int, Location]] = defaultdict(dict)
        for name, (file,) in _write_partitioned_text(
            sorted_df, "piece", staging / "pieces"
        ).items():
            index, _, file_name = name.partition("-")
            if "/" in file_name:
                raise ValueError(
                    f"{file_name!r} is not the name of a file in a flat folder"
                )
            files[file_name][int(index)] = file
        sorted_parts = [
            [parts[index] for index in sorted(parts)] for parts in files.values()
        ]
        move_files(
            zip(
                map(join_pieces, sorted_parts),
                (output_dir / name for name in files),
                strict=True,
            )
        )


def write_vertex_shards(
    lines: DataFrame, output_dir: PathLike, new_columns: Sequence[str] = ()
) -> None:
    """Write numbered vertex lines back to their shards, appending ``new_columns`` to headers."""
    header = concat_ws(FIELD_SEPARATOR, "line", *map(lit, new_columns))
    line = when(col("line_no") == 1, header).otherwise(col("line"))
    write_line_files(lines.withColumn("line", line), output_dir)


def write_table_shards(
    lines: DataFrame, output_dir: PathLike, table: str, header: str
) -> None:
    """Write each partition of ``line`` rows as ``<table>_<n>_0.csv``, without a shuffle."""
    output_dir = Location(lines.sparkSession, output_dir)
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
    text_df = lines.select(concat_ws("\n", when(is_first_row, header), "line"))
    with output_dir.staging() as staging:
        write_part_files(text_df, staging / "shards", "text")
        files = list_task_files(staging / "shards")
        _publish_shards(
            [files[task] for task in sorted(files)], output_dir, table, header
        )


def write_edge_shards(
    lines: DataFrame,
    output_dir: PathLike,
    relations: Sequence[Relation] = RELATIONS,
    flat: bool = False,
) -> None:
    """Write ``relation``, ``line`` rows unsorted to ``<output_dir>/<relation>/<relation>_<n>_0.csv``.

    Runs in one pass without a shuffle: each task writes one shard per relation in its partition.
    ``flat`` omits the relation subfolders, matching the layout of the raw input.
    """
    output_dir = Location(lines.sparkSession, output_dir)
    concat_lines = partial(
        _concat_lines_by_relation, headers={r.name: r.header for r in relations}
    )
    batched_df = lines.select("relation", "line").mapInArrow(
        concat_lines, "relation string, bundle_no bigint, text string"
    )
    sorted_df = batched_df.sortWithinPartitions("relation", "bundle_no").drop(
        "bundle_no"
    )
    with output_dir.staging() as staging:
        files = _write_partitioned_text(sorted_df, "relation", staging / "shards")
        for r in relations:
            _publish_shards(
                files[r.name],
                output_dir if flat else output_dir / r.name,
                r.name,
                r.header,
            )


def _concat_lines_by_relation(
    batches: Iterator[pa.RecordBatch], headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines by relation, prepending each relation's header once per task.

    Spark's built-in writers support only one header for all files in a job.
    """
    seen_relations: set[str] = set()
    for batch_no, batch in enumerate(batches):
        lines = pa.table(
            {"relation": batch["relation"], "line": batch["line"].cast(pa.string())}
        )
        grouped = lines.group_by("relation", use_threads=False).aggregate(
            [("line", "list")]
        )
        names = grouped["relation"].to_pylist()
        prefixes = pa.array(
            ["" if name in seen_relations else f"{headers[name]}\n" for name in names]
        )
        seen_relations.update(names)
        bodies = pc.binary_join(grouped["line_list"].combine_chunks(), "\n")
        texts = pc.binary_join_element_wise(prefixes, bodies, "")
        batch_nos = [batch_no] * len(names)
        yield pa.record_batch(
            {"relation": names, "bundle_no": batch_nos, "text": texts}
        )


def _write_partitioned_text(
    df: DataFrame, partition_col: str, folder: Location
) -> dict[str, list[Location]]:
    """Write text partitioned by ``partition_col`` and return the files for each partition value."""
    write_part_files(df, folder, "text", partition_col)
    files = defaultdict(list)
    for file in folder.find(f"{partition_col}=*/part-*"):
        files[unquote(file.parent.name.removeprefix(f"{partition_col}="))].append(file)
    return files


def _publish_shards(
    files: Sequence[Location], folder: Location, table: str, header: str
) -> None:
    folder.make_folder()
    move_files((file, folder / f"{table}_{n}_0.csv") for n, file in enumerate(files))
    if not files:
        (folder / f"{table}_0_0.csv").write_text(f"{header}\n")
