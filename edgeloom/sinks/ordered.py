"""Write relations to files sorted by key, using a single shuffle for all relations.

Each task sorts one range of similar size. A boundary inside a non-skewed key moves back to the
start of that key and begins a new file. A hot key spanning several ranges is sorted and written by
one task per range if the file system supports native concatenation, and by one task otherwise.
Single-file output is always sorted per range; without concatenation, one task copies the parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    spark_partition_id,
    substring,
    when,
)

from edgeloom.functions.constants import constant
from edgeloom.functions.fields import first_field
from edgeloom.operators.ranges import RANGE_NO, RangeBoundaries, Sample
from edgeloom.runtime.files import Location
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.pieces import (
    copy_as_text,
    join_pieces,
    list_task_files,
    write_part_files,
)

# Range boundaries are collected and embedded in the plan, so strings are truncated to this length.
_MAX_BOUNDARY_CHARS = 128


class Layout(Enum):
    """How the sorted rows of a relation are divided into files."""

    WHOLE_KEYS = "whole-keys"
    """No key spans two files."""
    EVEN_FILES = "even-files"
    """A hot key may span files, so multiple tasks can write it on any file system."""
    SINGLE_FILE = "single-file"
    """Exactly one file, for loaders that expect it."""


@dataclass(frozen=True)
class _FilePlan:
    """The range boundaries of a sort, and the relation and range numbers of each output file."""

    ranges: RangeBoundaries
    files: list[tuple[str, list[int]]]

    def assemble(self, staging: Location) -> dict[str, list[Location]]:
        task_files = list_task_files(staging)
        by_relation: dict[str, list[Location]] = {
            relation: [] for relation, _ in self.files
        }
        for relation, range_nos in self.files:
            if parts := [
                task_files[range_no] for range_no in range_nos if range_no in task_files
            ]:
                by_relation[relation].append(join_pieces(parts))
        return by_relation

    def copy_single_files(self, staging: Location) -> dict[str, list[Location]]:
        task_files = list_task_files(staging)
        parts = {
            name: [task_files[n] for n in range_nos if n in task_files]
            for name, range_nos in self.files
        }
        jobs = [
            partial(copy_as_text, relation_parts) for relation_parts in parts.values()
        ]
        files = run_concurrently(staging.spark, *jobs) if jobs else []
        return {name: [file] for name, file in zip(parts, files, strict=True)}


def _plan_files(
    sampled: RangeBoundaries, relations: Sequence[str], layout: Layout, can_concat: bool
) -> _FilePlan:
    """Plan files from sampled (relation, key, ...) bounds. Null padding marks a group's start."""
    starts = {relation: [((relation,), True)] for relation in sorted(relations)}
    for (relation, key), group in groupby(sampled.cuts, key=lambda bound: bound[:2]):
        starts[relation].append(((relation, key), layout is not Layout.SINGLE_FILE))
        if len(key_bounds := list(group)) > 1:
            starts[relation].extend(
                (bound, layout is Layout.EVEN_FILES) for bound in key_bounds
            )

    bounds, files = [], []
    for relation, range_starts in starts.items():
        for bound, starts_new_file in range_starts:
            if starts_new_file:
                files.append((relation, []))
            if starts_new_file or can_concat:
                files[-1][1].append(len(bounds))
                bounds.append(bound + (None,) * (len(sampled.schema) - len(bound)))
    return _FilePlan(RangeBoundaries(sampled.schema, bounds[1:]), files)


def _route(
    df: DataFrame,
    sample: Sample,
    relations: Sequence[str],
    key: Column,
    layout: Layout,
    can_concat: bool = False,
) -> tuple[DataFrame, _FilePlan]:
    """Assign each row to a range, breaking ties between equal prefixes by input partition id.

    Keys too long for a range boundary share a range with all keys that have the same prefix.
    """

    def truncate_if_string(value: Column) -> Column:
        is_string = df.select(value).dtypes[0][1] == "string"
        return substring(value, 1, _MAX_BOUNDARY_CHARS) if is_string else value

    is_short_key = length(key.cast("string")) < _MAX_BOUNDARY_CHARS
    value_cols = [
        truncate_if_string(col(name)) for name in df.columns if name != "relation"
    ]
    tiebreakers = [
        when(is_short_key, column) for column in [*value_cols, spark_partition_id()]
    ]
    sort_cols = {
        f"_place_{n}": column
        for n, column in enumerate([truncate_if_string(key), *tiebreakers])
    }
    order_by = ["relation", *(column.alias(name) for name, column in sort_cols.items())]
    plan = _plan_files(
        RangeBoundaries.from_sample(sample, order_by), relations, layout, can_concat
    )
    return plan.ranges.assign(df.withColumns(sort_cols)).drop(*sort_cols), plan


def stage_ordered_text(
    lines: DataFrame,
    staging: Location,
    headers: Mapping[str, str],
    layout: Layout = Layout.WHOLE_KEYS,
    sample: Sample | None = None,
) -> dict[str, list[Location]]:
    """Sort ``relation``, ``line`` rows by first field into text files in a new ``staging`` folder.

    Returns the ordered files of each relation in ``headers``. Every file starts with its relation's
    header, and an empty relation gets one header-only file. Pass an existing ``sample`` of the
    lines to avoid an extra scan.
    """
    key = first_field(col("line"))
    lines = lines.select("relation", "line")
    sample = sample or Sample.of(lines)
    native_concat = staging.can_concatenate()
    needs_copy = layout is Layout.SINGLE_FILE and not native_concat
    assigned_df, plan = _route(
        lines, sample, list(headers), key, layout, native_concat or needs_copy
    )
    file_headers = constant(
        [
            {RANGE_NO: range_nos[0], "header": headers[name]}
            for name, range_nos in plan.files
        ],
        f"array<struct<{RANGE_NO}: int, header: string>>",
    )
    headers_df = lines.sparkSession.range(1, numPartitions=1).select(
        inline(file_headers)
    )
    # Header rows have a null line, so they sort first.
    df = assigned_df.select(RANGE_NO, "line").unionByName(
        headers_df, allowMissingColumns=True
    )
    partitioned_df = plan.ranges.distribute(df).withColumn("_key", key)
    text_df = partitioned_df.sortWithinPartitions("_key", "line").select(
        coalesce("line", "header")
    )
    write_part_files(text_df.toDF("line"), staging, "parquet" if needs_copy else "text")
    staged_files = (
        plan.copy_single_files(staging) if needs_copy else plan.assemble(staging)
    )
    return {
        name: [file for file in files if file.size() > len(headers[name].encode()) + 1]
        or files[:1]
        for name, files in staged_files.items()
    }


def stage_ordered_parquet(
    df: DataFrame, staging: Location, key: Column, layout: Layout = Layout.WHOLE_KEYS
) -> dict[str, list[Location]]:
    """Sort each ``relation`` of ``df`` by ``key`` into Parquet files and return them in order."""
    row_counts = dict(df.groupBy("relation").count().collect())
    if not row_counts:
        return {}
    sample = Sample.of(df, sum(row_counts.values()))
    assigned_df, plan = _route(df, sample, list(row_counts), key, layout)
    sorted_df = (
        plan.ranges.distribute(assigned_df).drop(RANGE_NO).sortWithinPartitions(key)
    )
    write_part_files(sorted_df, staging, "parquet")
    return plan.assemble(staging)
