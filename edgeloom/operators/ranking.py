"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank_no``.

    For ``k`` up to 1,000, Spark applies the limit in every task before the shuffle, so each task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)
