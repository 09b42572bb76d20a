"""Session setup, task sizing and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

ROWS_PER_TASK_SETTING = "spark.edgeloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 25_000
_GROUPS_PER_TASK = 20
SMALL_TASK_BYTES_SETTING = "spark.edgeloom.smallTaskBytes"
DEFAULT_SMALL_TASK_BYTES = 8 * 1024 * 1024
# Approximate shuffle size of an edge's two endpoints or of one line of text.
_SHUFFLED_ROW_BYTES = 32


def build_session(
    app_name: str = "edgeloom",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Build a session for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording a Python call site for each column costs more than building the column.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def child_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with the config of ``spark``, overridden by ``settings``."""
    child = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - child.conf.getAll.items()),
        *settings.items(),
    ]:
        child.conf.set(key, value)
    return child


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark`` using a union, which inherits the session of its left side."""
    if df.sparkSession is spark:
        return df
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)


def small_task_session(spark: SparkSession, shuffle_bytes: int = 0) -> SparkSession:
    """Create a child session whose tasks each read only a few megabytes of file or shuffle data.

    Spark sizes tasks by compressed bytes, but ids take about 30 times more space in a hash table or
    a sort. Shuffles start with enough partitions for ``shuffle_bytes``. Input splits are determined
    by the session that reads the files, so read them with the returned session.
    """
    max_bytes = int(
        spark.conf.get(SMALL_TASK_BYTES_SETTING, str(DEFAULT_SMALL_TASK_BYTES))
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": math.ceil(
            max_bytes / 8
        ),
    }
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in limits.items()
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    key = (
        initial_partitions_key
        if spark.conf.get(initial_partitions_key, None)
        else shuffle_partitions_key
    )
    settings[key] = max(int(spark.conf.get(key)), math.ceil(shuffle_bytes / max_bytes))
    return child_session(spark, settings)


def bind_to_small_task_session(
    df: DataFrame, *other_dfs: DataFrame, total: int | None = None
) -> DataFrame:
    """Bind ``df`` to a ``small_task_session`` sized for ``df`` and ``other_dfs`` combined.

    Each input is counted unless the ``total`` row count is given, so inputs should be plain scans.
    """
    if total is None:
        total = sum(table.count() for table in (df, *other_dfs))
    return bind_to_session(
        df, small_task_session(df.sparkSession, total * _SHUFFLED_ROW_BYTES)
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should sort or write."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def rows_per_group(spark: SparkSession) -> int:
    """Return the maximum number of rows per in-memory group. Larger groups are split."""
    return max(rows_per_task(spark) // _GROUPS_PER_TASK, 2)


def compute_task_count(spark: SparkSession, total_rows: int) -> int:
    """Return a task count that respects ``rows_per_task`` and uses all cores given enough rows."""
    min_tasks = math.ceil(total_rows / rows_per_task(spark))
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_rows // MIN_ROWS_PER_TASK
    )
    return max(min_tasks, parallelism, 2)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to improve core utilization.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value together with its code, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
