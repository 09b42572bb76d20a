"""Intermediate results persisted to the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from edgeloom.errors import EdgeloomError
from edgeloom.runtime.files import Location, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise EdgeloomError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="edgeloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the shared checkpoint directory."""
    return Location(spark, shared_folder(spark)) / unique_name(purpose)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_with_metric(df, count("*"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as compressed Parquet to allow column pruning."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, "step"))


def store_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` as Parquet and compute the aggregate ``metric`` in the same pass."""
    return IterationStore().store(df, metric)


class IterationStore:
    """Tracks an iterative job's intermediate tables so each can be deleted once it is unused.

    A checkpoint inherits its plan's size estimate, which repeated self-joins square on every
    iteration until estimation takes longer than the job. A table resets it to the actual size.
    """

    def __init__(self) -> None:
        self._stored: dict[int, tuple[DataFrame, Location]] = {}

    def store(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Materialize ``df`` and return it with its ``metric`` value (default: row count)."""
        observation = Observation()
        metric = count("*") if metric is None else metric
        folder = scratch_folder(df.sparkSession, "step")
        stored_df = _write_and_reload(
            df.observe(observation, metric.alias("measure")), folder
        )
        self._stored[id(stored_df)] = stored_df, folder
        return stored_df, observation.get["measure"]

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing ``tables``, ignoring any that ``store`` did not return."""
        for table in tables:
            if id(table) in self._stored:
                self._stored.pop(id(table))[1].remove()


def _write_and_reload(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(str(folder), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.for_reading)
