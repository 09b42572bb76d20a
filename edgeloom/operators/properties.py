"""Aggregate one-row-per-value properties into lists and join the lists to vertices.

A long list is sorted in chunks across many tasks, and only the final concatenation runs in one.
For lists too long to fit in one cell, use ``edgeloom.layouts.adjacency`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from edgeloom.catalog import LIST_SEPARATOR
from edgeloom.functions.fields import join_fields
from edgeloom.operators.joins import skew_join
from edgeloom.operators.ranges import RANGE_NO, RangeBoundaries, Sample
from edgeloom.operators.skew import split_hot_keys


def collect_property(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str] = (),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Group by ``keys`` and collect values into ``vals``, sorted by ``order_by``, then by value.

    Duplicates are kept unless ``distinct`` is set, which keeps only each value's first occurrence.
    """
    return _collect_ordered_lists(
        values, keys, [*order_by, value_col], {"vals": lit(True)}, distinct
    )


def collect_properties(
    values: DataFrame,
    on: str,
    names: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Collect ``val`` like ``collect_property``, with one column per ``property`` in ``names``.

    Empty lists become null. All properties are collected in a single aggregation.
    """
    filters = {name: col("property") == name for name in names}
    lists = _collect_ordered_lists(values, [on], [*order_by, "val"], filters, distinct)
    return lists.withColumns({name: when(size(name) > 0, col(name)) for name in names})


def attach_properties(vertices: DataFrame, lists: DataFrame, on: str) -> DataFrame:
    """Left join the columns of ``lists`` to ``vertices``. Unmatched vertices get nulls."""
    property_cols = [name for name in lists.columns if name != on]
    return skew_join(vertices, lists, on, "left").select(
        *vertices.columns, *property_cols
    )


def append_lists(
    vertex_lines: DataFrame, values: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Append one ``;``-delimited field per property in ``names`` to each vertex ``line``.

    Both inputs have ``vertex_id``, ``file_name`` and ``line_no``; ``values`` also has ``property``
    and ``val``. Values keep their input order. Header lines are left unchanged.
    """
    lists = collect_properties(values, "vertex_id", names, ["file_name", "line_no"])
    fields = lists.withColumns(
        {name: array_join(name, LIST_SEPARATOR) for name in names}
    )
    line = col("line")
    extended = when(col("line_no") > 1, join_fields(line, *map(col, names))).otherwise(
        line
    )
    joined = attach_properties(vertex_lines, fields, "vertex_id")
    return joined.withColumn("line", extended).drop(*names)


def _collect_ordered_lists(
    values: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    filters: Mapping[str, Column],
    distinct: bool,
) -> DataFrame:
    """For each filter, collect the last ``order_by`` column of matching rows into a sorted list."""
    collect_fn = collect_set if distinct else collect_list

    def finalize_list(vals: Column, name: str) -> Column:
        return (array_distinct(vals) if distinct else vals).alias(name)

    def collect_sorted(name: str) -> Column:
        entry = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
        entries = sort_array(collect_fn(when(filters[name], entry)))
        return finalize_list(
            entries[order_by[-1]] if len(order_by) > 1 else entries, name
        )

    def concat_chunks(name: str) -> Column:
        sorted_chunks = sort_array(collect_list(struct(RANGE_NO, name)))
        return finalize_list(flatten(sorted_chunks[name]), name)

    list_aggs = [collect_sorted(name) for name in filters]
    non_hot, hot = split_hot_keys(values, keys)
    short_lists = non_hot.groupBy(*keys).agg(*list_aggs)
    if hot is None:
        return short_lists
    with_ranges = RangeBoundaries.from_sample(
        Sample.of(hot), [*keys, *order_by]
    ).assign(hot)
    chunks = with_ranges.groupBy(*keys, RANGE_NO).agg(*list_aggs)
    return short_lists.unionByName(
        chunks.groupBy(*keys).agg(*map(concat_chunks, filters))
    )
