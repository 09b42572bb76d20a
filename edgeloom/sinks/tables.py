"""Parquet output: plain tables and versioned tables with atomic commits."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgeloom.errors import MissingInputError, OutputExistsError
from edgeloom.runtime.files import Location, PathLike, unique_name

logger = logging.getLogger(__name__)


def write_table(
    df: DataFrame,
    output_dir: PathLike,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    output_dir = Location(df.sparkSession, output_dir)
    df.write.partitionBy(*partition_by).parquet(
        str(output_dir), compression=compression
    )
    return (
        output_dir.spark.read.schema(df.schema)
        .parquet(output_dir.for_reading)
        .select(*df.columns)
    )


class VersionedTable:
    """A table stored as numbered version folders, each visible only after it is committed.

    A version is written to a uniquely named folder and committed by creating an empty marker file
    with the same name. This is atomic on every file system, so an interrupted write leaves either
    the old or the new version. Old versions are retained for active readers. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, root: PathLike) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._markers = self.root / "_committed"

    def committed(self) -> dict[int, Location]:
        """Return the folder of each committed version, in ascending version order."""
        return {
            int(name.split("-")[1]): self.root / name for name in self._markers.names()
        }

    def latest(self) -> Location:
        committed = self.committed()
        if not committed:
            raise MissingInputError(f"{self.root} has no committed version")
        return committed[max(committed)]

    def read(self) -> DataFrame:
        """Read the latest committed version as Parquet."""
        return self.spark.read.parquet(self.latest().for_reading)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[Location]:
        """Yield the folder for a new version and commit it if the block exits without error."""
        if version is None:
            version = max(self.committed(), default=-1) + 1
        folder = self.root / unique_name(f"version-{version:010d}")
        yield folder
        if version in self.committed():
            raise OutputExistsError(
                f"another writer committed version {version} of {self.root}"
            )
        (self._markers / folder.name).write_text()
        logger.info("committed %s", folder)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as Parquet and commit it as a new version."""
        with self.writing(version) as folder:
            df.write.parquet(str(folder))
