"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from edgeloom.runtime.scratch import checkpoint_with_metric

BROADCAST_BYTES_SETTING = "spark.edgeloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark does not split a skewed partition when an aggregate before or after the join shares its
    partitioning, which is common in graph workloads. Adding a hash of the keys as an extra join key
    gives the join its own shuffles. A side that turns out to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_route", F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, ["_route", *join_keys], how).drop("_route")


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that is usually, but not necessarily, small."""
    return LookupTable(table).join_to(df, on, how)


class LookupTable:
    """A table checkpointed and sized once for reuse in joins. Map columns are not supported.

    A small table is broadcast, so the other side is never shuffled. AQE would only switch to a
    broadcast join after both sides had written their shuffle output.
    """

    def __init__(self, table: DataFrame) -> None:
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in table.schema
        )
        self._table, total_bytes = checkpoint_with_metric(table, F.sum(row_bytes))
        threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_empty = total_bytes is None
        self._is_small = self.is_empty or total_bytes <= int(threshold)

    def join_to(
        self, df: DataFrame, on: str | Sequence[str], how: str = "left"
    ) -> DataFrame:
        if not self._is_small:
            return skew_join(df, self._table, on, how)
        return df.join(
            broadcast(self._table), on if isinstance(on, str) else list(on), how
        )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the bytes a value occupies in a row."""
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case ArrayType(elementType=element_type):
            zero = lit(0).cast("bigint")
            data_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case StructType():
            data_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            data_bytes = lit(0)
    return coalesce(data_bytes, lit(0)).cast("bigint") + _BYTES_PER_FIELD
