"""Shared folder layout, sinks and query execution for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.session import session_settings

# Spark sets this local property on every streaming task. The batch id is stable across retries.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"

# State grows with the graph and never expires, so it belongs on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def group_across_batches(stream: DataFrame, *keys: str) -> tuple[GroupedData, Column]:
    """Return stateful groups and an aggregate that is true only in a group's first batch.

    Unlike ``dropDuplicates``, this partially aggregates duplicates of a hot key before the shuffle.
    """

    @arrow_udf("bigint")
    def get_batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY)), len(rows)
        )

    groups = stream.withColumn("batch_id", get_batch_id(lit(True))).groupBy(*keys)
    return groups, F.min("batch_id") == F.max("batch_id")


class StreamJob(ABC):
    """Base class for streaming jobs.

    ``state_partitions`` is fixed by the first run and defaults to the session's shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, root: PathLike, state_partitions: int | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._state_partitions = state_partitions

    @abstractmethod
    def run(self, stream: DataFrame, /) -> None:
        """Process all input that has arrived on ``stream`` since the last run."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's table as of its last committed batch."""

    def _append_to(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Build a writer for Spark's built-in Parquet sink, which commits each batch exactly once."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        return writer.option("path", str(self.root / table))

    def _read_appended(self, table: str, schema: str) -> DataFrame:
        names = [column.split()[0] for column in schema.split(",")]
        return (
            self.spark.read.schema(schema)
            .parquet(str(self.root / table))
            .select(*names)
        )

    @staticmethod
    def _for_each_batch(
        df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer. Batches may be retried, so ``handler`` must be idempotent."""
        return df.writeStream.outputMode("update").foreachBatch(handler)

    def _drain(self, **writers: DataStreamWriter) -> None:
        """Run the named writers concurrently until they have processed all available input."""
        settings = {
            k: self.spark.conf.get(k, None) or v for k, v in _STATE_DEFAULTS.items()
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = self._state_partitions
        with ExitStack() as stack:
            queries = []
            with session_settings(self.spark, settings):
                for name, writer in writers.items():
                    writer.option(
                        "checkpointLocation", str(self.root / "checkpoints" / name)
                    )
                    queries.append(writer.trigger(availableNow=True).start())
                    stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
