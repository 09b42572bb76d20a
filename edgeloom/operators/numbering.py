"""Row numbers and running totals over groups of any size.

A window over a whole group forces that group into one task. These operators apply windows only
within ranges of bounded size, then offset each range by the total of the preceding ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, when

from edgeloom.functions.constants import constant, constant_rows
from edgeloom.operators.ranges import RANGE_NO, RangeBoundaries, Sample

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    expected_rows: int | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of the integer ``amounts``.

    The result is sorted by ``group_by``, ``order_by`` across partitions. ``df`` is evaluated
    several times, so it should be a plain scan or a checkpoint.
    """
    ranges = RangeBoundaries.from_sample(
        Sample.of(df, expected_rows), [*group_by, *order_by]
    )
    with_ranges = ranges.assign(df)
    range_no = col(RANGE_NO)
    boundary_groups = [boundary[: len(group_by)] for boundary in ranges.cuts]

    def is_in_boundary_group(boundary_idx: Column) -> Column:
        if not group_by:
            return lit(True)
        groups = constant_rows(boundary_groups, ranges.schema[: len(group_by)])
        return get(groups, boundary_idx) == struct(*group_by)

    # Only the group at a boundary continues into the next range, so this is one row per boundary.
    trailing_groups = with_ranges.filter(is_in_boundary_group(range_no)).groupBy(
        RANGE_NO
    )
    subtotals = trailing_groups.agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    ).collect()

    window = (
        Window.partitionBy(RANGE_NO, *group_by)
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    totals = {}
    for name, amount in amounts.items():
        offsets = _compute_range_offsets(
            boundary_groups, {row[RANGE_NO]: row[name] for row in subtotals}
        )
        offset = when(
            is_in_boundary_group(range_no - 1),
            constant(offsets, "array<bigint>")[range_no],
        )
        totals[name] = offset.otherwise(0) + F.sum(amount).over(window)
    return ranges.distribute(with_ranges).withColumns(totals).drop(RANGE_NO)


def _compute_range_offsets(
    boundary_groups: Sequence[tuple], subtotals: Mapping[int, int]
) -> list[int]:
    """Return, for each range, the total of its first group over all preceding ranges."""
    offsets, group_totals = [0], Counter()
    for boundary_idx, group in enumerate(boundary_groups):
        group_totals[group] += subtotals.get(boundary_idx, 0)
        offsets.append(group_totals[group])
    return offsets


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    expected_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, per group or global if ``group_by`` is empty."""
    return add_running_totals(
        df, group_by, order_by, {output_col: lit(1)}, expected_rows
    )
