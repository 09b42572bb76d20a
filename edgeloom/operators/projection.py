"""Projection of columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. For parsing expressions this repeats work and quickly makes the generated method too
    large for the JIT compiler. A filter is never pushed below the generator producing its column.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(values)))
