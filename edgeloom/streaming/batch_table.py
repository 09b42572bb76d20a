"""A merge-on-read table that a stream updates without a full rewrite or full scan per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, xxhash64

from edgeloom.runtime.files import Location
from edgeloom.runtime.scratch import checkpoint

Transform = Callable[[DataFrame], DataFrame]

_BATCH_ID = "batch_id"
_FOLDER_PREFIX = "batch-"
_COMMIT_MARKER = "_COMMITTED"


def sum_increments(*sum_columns: str) -> Transform:
    """Return a transform that sums ``sum_columns`` by the other columns and drops all-zero totals."""

    def combine(changes: DataFrame) -> DataFrame:
        keys = [
            name for name in changes.columns if name not in (*sum_columns, _BATCH_ID)
        ]
        totals = changes.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in sum_columns))

    return combine


def keep_latest(*keys: str) -> Transform:
    """Return a transform that applies changes as full-row upserts on ``keys``."""

    def combine(changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in (*keys, _BATCH_ID)
        ]
        return changes.groupBy(*keys).agg(
            *(max_by(c, _BATCH_ID).alias(c) for c in value_columns)
        )

    return combine


class BatchTable:
    """A table stored as one folder of changes per batch, merged by ``combine`` on read.

    Compaction is tiered: every ``fan_in``-th batch compacts the last ``fan_in`` batches, every
    ``fan_in**2``-th the last ``fan_in**2``, and so on. After n batches, each row has been rewritten
    O(log n) times and a read opens O(log n) folders. Without ``combine``, the table is append-only.

    With ``clustered_by``, files and their pages cover narrow ranges of that column, so a
    ``matching`` filter skips nearly all of them.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        combine: Transform | None = None,
        fan_in: int = 8,
        clustered_by: str | None = None,
    ) -> None:
        self._root = root
        self._schema = f"{schema}, {_BATCH_ID} bigint"
        self._combine = combine or (lambda changes: changes.drop(_BATCH_ID))
        self._fan_in = fan_in
        self._cluster = clustered_by

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes idempotently, skipping the write if it is already committed."""
        if self._is_committed(batch_id):
            # The batch must still be evaluated, or the stream's state store would fall behind.
            changes.write.format("noop").mode("append").save()
            return
        batch_id_column = lit(batch_id).cast("bigint")
        folder = self._folder(batch_id)
        df = changes.withColumn(_BATCH_ID, batch_id_column)
        if to_compact := self._folders(
            batch_id, since=batch_id + 1 - self._span(batch_id)
        ):
            merged = self._combine(df.unionByName(self._scan(to_compact)))
            df = merged.withColumn(_BATCH_ID, batch_id_column)
        if self._cluster:
            df = checkpoint(df).orderBy(self._cluster, xxhash64(*df.columns))
        folder.set_aside()
        df.write.parquet(str(folder))
        (folder / _COMMIT_MARKER).write_text()

    def read(
        self, before: int | None = None, key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch. ``key_filter`` precedes any shuffle."""
        if before is None:
            latest = self._root.find(f"{_FOLDER_PREFIX}*")[-1:]
            before = (
                1 + int(latest[0].name.removeprefix(_FOLDER_PREFIX)) if latest else 0
            )
        return self._combine(key_filter(self._scan(self._folders(before))))

    def matching(self, values: DataFrame) -> Column:
        """Build a filter on the cluster column from ``values``, one integer column with a small range."""
        in_list = ", ".join(str(value) for (value,) in values.distinct().collect())
        return expr(f"{self._cluster} IN ({in_list})") if in_list else lit(False)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the folder of ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"{_FOLDER_PREFIX}{batch_id:012d}"

    def _is_committed(self, batch_id: int) -> bool:
        return (self._folder(batch_id) / _COMMIT_MARKER).exists()

    def _folders(self, before: int, since: int = 0) -> list[Location]:
        folders, batch_id = [], before - 1
        while batch_id >= since:
            is_committed = self._is_committed(batch_id)
            if is_committed:
                folders.append(self._folder(batch_id))
            batch_id -= self._span(batch_id) if is_committed else 1
        return folders

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        reader = self._root.spark.read.schema(self._schema)
        return reader.parquet(*(folder.for_reading for folder in folders))
