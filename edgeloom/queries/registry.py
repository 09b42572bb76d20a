"""Registry of queries by name, used by the CLI and by tools that run every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgeloom.queries import (
    audits,
    edges,
    indexes,
    layouts,
    learning,
    social,
    statistics,
    streams,
    vertices,
)

_MODULES = (
    indexes,
    edges,
    vertices,
    audits,
    layouts,
    statistics,
    social,
    learning,
    streams,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).partition("\n")[0]


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules by name, with its reference SQL, if any."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
