"""Count runs of consecutive equal keys in files, in scan order.

Comparing a row with the previous one in a window function would shuffle every row, although a scan
already reads each file split in order. Instead, each task computes running counts over its own
splits, and Spark aggregates one summary row per split. The files are scanned once.

The input must come directly from a scan and have the ``SPLIT_KEY`` columns and a ``key``. Rows with
a null key are skipped, except that the first row of each file is returned separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, max_by, min_by

from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import checkpoint, store

SPLIT_KEY = ("relation", "file_name", "split")


def summarize_splits(
    df: DataFrame, sum_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return one summary row per split with non-null keys, and the first row of each file.

    A summary has the counts of ``lines``, ``runs`` and key ``descents``; the sums of ``sum_columns``;
    the lengths of the ``first_run``, ``last_run`` and ``longest_run``; the ``first_key`` and
    ``last_key``; and the last key and file name of the relation's preceding split, as
    ``previous_key`` and ``previous_file``.
    """
    counts = [
        "lines",
        "runs",
        "descents",
        "first_run",
        "last_run",
        "longest_run",
        *sum_columns,
    ]
    boundary_rows = checkpoint(_add_running_counts(df, counts, ends_only=True))
    splits = (
        boundary_rows.dropna(subset="key")
        .groupBy(*SPLIT_KEY)
        .agg(
            *(max_by(f"{name}_so_far", "lines_so_far").alias(name) for name in counts),
            min_by("key", "lines_so_far").alias("first_key"),
            max_by("key", "lines_so_far").alias("last_key"),
        )
    )
    lag_columns = {
        "previous_key": lag("last_key").over(_relation_window()),
        "previous_file": lag("file_name").over(_relation_window()),
    }
    return splits.withColumns(lag_columns), boundary_rows.filter(isnull("key")).select(
        *df.columns
    )


def number_runs(df: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``run_no``, the 1-based index of the row's run of equal keys within its relation.

    Files are ordered by name, and a run may span files. For each of ``sum_columns``, which must hold
    counts, ``<name>_so_far`` is the running total within the relation, including the current row.
    """
    counts = ["runs", *sum_columns]
    counted = store(_add_running_counts(df, counts))
    splits = (
        counted.filter("is_end")
        .groupBy(*SPLIT_KEY)
        .agg(
            *(F.max(f"{name}_so_far").alias(name) for name in counts),
            min_by("key", "runs_so_far").alias("first_key"),
            max_by("key", "runs_so_far").alias("last_key"),
        )
    )
    continues_run = (
        col("first_key")
        .eqNullSafe(lag("last_key").over(_relation_window()))
        .cast("int")
    )
    increments = {name: col(name) for name in sum_columns} | {
        "runs": col("runs") - col("goes_on")
    }
    offsets = splits.withColumn("goes_on", continues_run).select(
        *SPLIT_KEY,
        *(
            (F.sum(increments[n]).over(_relation_window()) - col(n)).alias(
                f"{n}_before"
            )
            for n in counts
        ),
    )
    run_no, *sums = (col(f"{name}_before") + col(f"{name}_so_far") for name in counts)
    return lookup_join(counted, offsets, SPLIT_KEY).select(
        *df.columns,
        run_no.alias("run_no"),
        *(
            total.alias(f"{name}_so_far")
            for name, total in zip(sum_columns, sums, strict=True)
        ),
    )


def _relation_window() -> WindowSpec:
    return Window.partitionBy("relation").orderBy("file_name", "split")


def _add_running_counts(
    df: DataFrame, counts: Sequence[str], ends_only: bool = False
) -> DataFrame:
    """Add a running count ``<name>_so_far`` within each split for each of ``counts``.

    ``is_end`` flags the first and last row of each split, and may flag other rows too.
    ``ends_only`` keeps only the flagged rows, and adds each file's first row with a null key.
    """
    added_types = {f"{name}_so_far": "bigint" for name in counts} | {
        "is_end": "boolean"
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in added_types.items()
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, last_row = _SplitCounter(counts), None
        for batch in batches:
            if ends_only:
                yield _first_rows_of_files(batch, last_row, counts)
            if len(keyed := batch.filter(batch["key"].is_valid())):
                counted = counter.count(keyed)
                yield counted.filter(counted["is_end"]) if ends_only else counted
            last_row = batch[-1:]

    return df.mapInArrow(
        count_partition, df.withColumns(null_columns).schema.toNullable()
    )


def _first_rows_of_files(
    batch: pa.RecordBatch, last_row: pa.RecordBatch | None, counts: Sequence[str]
) -> pa.RecordBatch:
    rows = batch.filter(
        _detect_changes(batch, last_row, SPLIT_KEY) & (np.asarray(batch["split"]) == 0)
    )
    column_types = {
        "key": rows["key"].type,
        **{f"{name}_so_far": pa.int64() for name in counts},
    }
    null_columns = {
        name: pa.nulls(len(rows), data_type) for name, data_type in column_types.items()
    }
    return _with_columns(rows, null_columns, np.ones(len(rows), bool))


def _with_columns(
    batch: pa.RecordBatch, new_columns: dict, is_end: np.ndarray
) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
    return pa.record_batch(columns | new_columns | {"is_end": is_end})


def _lag_column(
    column: str, batch: pa.RecordBatch, last_row: pa.RecordBatch | None
) -> pa.Array:
    fill_row = batch[:1] if last_row is None else last_row
    return pa.concat_arrays([fill_row[column], batch[column][:-1]])


def _detect_changes(
    batch: pa.RecordBatch, last_row: pa.RecordBatch | None, columns: Sequence[str]
) -> np.ndarray:
    """Flag rows that differ from the previous row in ``columns`` or have no previous row."""
    column_masks = [
        pc.not_equal(batch[name], _lag_column(name, batch, last_row))
        for name in columns
    ]
    changes = np.any([np.asarray(mask) for mask in column_masks], axis=0)
    changes[0] |= last_row is None
    return changes


class _SplitCounter:
    """Running counts that carry over between Arrow batches and reset at each split."""

    def __init__(self, counts: Sequence[str]) -> None:
        self._carried = dict.fromkeys(counts, 0)
        self._last_row: pa.RecordBatch | None = None

    def count(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        is_split_start = _detect_changes(batch, self._last_row, SPLIT_KEY)
        is_run_start = is_split_start | _detect_changes(batch, self._last_row, ["key"])
        running: dict[str, np.ndarray] = {}
        for name, carried in self._carried.items():
            if name == "longest_run":
                # Offset each split above the previous one so the running maximum resets per split.
                offset = np.cumsum(is_split_start) << 40
                running_max = np.maximum.accumulate(offset + running["last_run"])
                running[name] = np.maximum(running_max, carried) - offset
            else:
                step = self._step(name, batch, is_run_start, running)
                total = carried + np.cumsum(step, dtype=np.int64)
                resets = is_run_start if name == "last_run" else is_split_start
                running[name] = total - np.maximum.accumulate(
                    np.where(resets, total - step, 0)
                )
        self._carried = {name: totals[-1] for name, totals in running.items()}
        self._last_row = batch[-1:]
        new_columns = {f"{name}_so_far": totals for name, totals in running.items()}
        return _with_columns(
            batch, new_columns, is_split_start | np.append(is_split_start[1:], True)
        )

    def _step(
        self,
        name: str,
        batch: pa.RecordBatch,
        is_run_start: np.ndarray,
        running: dict[str, np.ndarray],
    ) -> np.ndarray:
        match name:
            case "lines" | "last_run":
                return np.ones(len(batch), np.int64)
            case "runs":
                return is_run_start
            case "first_run":
                return running["runs"] == 1
            case "descents":
                is_descent = pc.less(
                    batch["key"], _lag_column("key", batch, self._last_row)
                )
                return np.asarray(is_descent) & (running["lines"] > 1)
        return np.asarray(batch[name])
