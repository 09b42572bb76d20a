"""Range partitioning into task-sized ranges with explicit, stable boundaries.

``repartitionByRange`` hides its boundaries and resamples them on every evaluation. Jobs that write
a header to each file, keep a key in one file or number rows across tasks need known boundaries that
are identical in every pass, so here a row's range is a pure function of its values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    struct,
    when,
)
from pyspark.sql.types import StructType

from edgeloom.errors import EdgeloomError
from edgeloom.functions.constants import constant_rows
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.session import ROWS_PER_TASK_SETTING, compute_task_count

RANGE_NO = "_range_no"
MAX_RANGES = 250_000
_SAMPLES_PER_RANGE = 200
_MAX_COLLECTED = 4 * MAX_RANGES
_SEED = 17


def sample_fraction(spark: SparkSession, total: int) -> float:
    """Return the sampling fraction needed to split about ``total`` rows into balanced ranges."""
    if (ranges := compute_task_count(spark, total)) > MAX_RANGES:
        raise EdgeloomError(
            f"{total} rows would need {ranges} ranges and a plan holds {MAX_RANGES}: "
            f"set {ROWS_PER_TASK_SETTING} to at least {math.ceil(total / MAX_RANGES)}"
        )
    sample_size = ranges * _SAMPLES_PER_RANGE
    return sample_size / max(total, sample_size)


def is_sampled(fraction: float) -> Column:
    return rand(_SEED) < fraction


@dataclass(frozen=True)
class Sample:
    """A random ``fraction`` of a table's ``rows``. It affects partition balance, never results."""

    rows: DataFrame
    fraction: float

    @classmethod
    def of(cls, df: DataFrame, total: int | None = None) -> Sample:
        """Sample ``df``, counting its rows first unless ``total`` is given."""
        fraction = sample_fraction(
            df.sparkSession, df.count() if total is None else total
        )
        return cls(df.filter(is_sampled(fraction)), fraction)


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending boundaries over the columns of ``schema``. Range n starts at ``cuts[n - 1]``."""

    schema: StructType
    cuts: list[tuple]

    @classmethod
    def from_sample(
        cls, sample: Sample, order: Sequence[Column | str]
    ) -> RangeBoundaries:
        """Compute balanced ranges. Boundaries can fall anywhere, so a hot leading key spans several.

        A sample too large to collect is sorted on the cluster and downsampled evenly.
        """
        keys, step = sample.rows.select(*order), 1
        sampled = keys.orderBy(*keys.columns).limit(_MAX_COLLECTED).collect()
        if len(sampled) == _MAX_COLLECTED:
            step = math.ceil(keys.count() / _MAX_COLLECTED)
            numbered = keys.orderBy(*keys.columns).select(
                "*", monotonically_increasing_id()
            )
            sampled = (
                numbered.filter(numbered[-1] % step == 0)
                .select(*keys.columns)
                .collect()
            )
        sampled = list(map(tuple, sampled))
        num_ranges = compute_task_count(
            keys.sparkSession, round(len(sampled) * step / sample.fraction)
        )
        boundaries = (
            [sampled[len(sampled) * n // num_ranges] for n in range(1, num_ranges)]
            if sampled
            else []
        )
        return cls(keys.schema, list(dict.fromkeys(boundaries)))

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_NO`` by binary search. Each projection finds one bit from its own pivots."""
        range_no = col(RANGE_NO)
        sort_key = struct(*self.schema.fieldNames()).cast(self.schema.toNullable())
        df = df.withColumns({"_position": sort_key, RANGE_NO: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = constant_rows(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], self.schema)
            in_upper_half = get(pivots, range_no) <= col("_position")
            df = df.withColumn(
                RANGE_NO, 2 * range_no + when(in_upper_half, 1).otherwise(0)
            )
        # A predicate pushed down through the search would double in size at every step.
        return with_columns_no_pushdown(df.drop("_position"), {RANGE_NO: range_no})

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by the assigned ``RANGE_NO`` so that partition n holds exactly range n."""
        return df.repartitionById(len(self), RANGE_NO)
