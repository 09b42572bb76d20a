"""File and directory utilities built on Hadoop's FileSystem API, so any Spark URI works."""

from __future__ import annotations

import copy
import logging
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from edgeloom.errors import OutputExistsError

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"
_MAX_CONCURRENT_MOVES = 16


class Location:
    """A file or directory path. Handles only metadata and small marker files, never table data."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self._uri.rstrip('/')}/{name}")

    def _at(self, uri: str) -> Location:
        location = copy.copy(self)
        location._uri = uri
        return location

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self._uri)

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self._uri.rpartition("/")[0])

    @property
    def for_reading(self) -> str:
        """The URI with glob characters escaped, so ``spark.read`` treats it as a literal path."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._uri)

    @property
    def mounted_path(self) -> str | None:
        """The local path for a ``file:`` URI, or ``None`` for any other scheme."""
        return (
            self._uri.removeprefix("file:") if self._uri.startswith("file:") else None
        )

    def same_as(self, other: Location) -> bool:
        """Return whether both locations refer to the same path, resolving local symlinks."""
        if self.mounted_path and other.mounted_path:
            return os.path.realpath(self.mounted_path) == os.path.realpath(
                other.mounted_path
            )
        return str(self) == str(other)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def find(self, pattern: str) -> list[Location]:
        """Return the sorted locations under this directory that match a glob pattern."""
        statuses = (
            self._fs.globStatus(self._path_class(f"{self.for_reading}/{pattern}")) or []
        )
        return [
            self._at(uri)
            for uri in sorted(status.getPath().toString() for status in statuses)
        ]

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory is missing."""
        return [entry.name for entry in self.find("*")]

    def file_sizes(self) -> dict[str, int]:
        """Map the name of each file directly in this directory to its size in bytes."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return {s.getPath().getName(): s.getLen() for s in statuses if s.isFile()}

    def require_empty(self) -> Location:
        """Return this directory if it is missing or empty, else raise ``OutputExistsError``."""
        if self.names():
            raise OutputExistsError(f"{self} is not empty")
        return self

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._path)
        return self

    def write_text(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> Location:
        """Rename this path to ``target`` without overwriting. The target's parent must exist."""
        path = target._path
        if self._fs.exists(path):
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, path):
            raise OSError(f"could not move {self} to {target}")
        return target

    def set_aside(self) -> None:
        """Move any existing file or directory to a backup in ``_superseded``, freeing this path."""
        if self.exists():
            backup = (self.parent / SUPERSEDED_FOLDER).make_folder() / unique_name(
                self.name
            )
            self.move_to(backup)
            logger.info("moved %s aside to %s", self, backup)

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS does."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, sources: Sequence[Location]) -> None:
        """Concatenate ``sources`` onto this file. All files must be in the same directory."""
        paths = self.spark.sparkContext._gateway.new_array(
            self._path_class, len(sources)
        )
        for index, source in enumerate(sources):
            paths[index] = source._path
        self._fs.concat(self._path, paths)

    def mark_complete(self) -> None:
        (self / COMPLETE_MARKER).write_text()
        logger.info("completed %s", self)

    def is_complete(self) -> bool:
        return (self / COMPLETE_MARKER).exists()

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory and delete it recursively on exit."""
        staging_dir = (self / unique_name("_staging")).make_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Delete this directory. Only use on directories this run created with ``unique_name``."""
        self._fs.delete(self._path, True)


PathLike = str | os.PathLike | Location


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def move_files(moves: Iterable[tuple[Location, Location]]) -> None:
    """Move files to their targets concurrently, since each move blocks on a file system call."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        futures = [pool.submit(source.move_to, target) for source, target in moves]
    for future in futures:
        future.result()
