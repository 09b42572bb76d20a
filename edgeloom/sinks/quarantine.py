"""Policies for handling malformed rows.

Parsers never drop malformed rows. They tag them with a ``reason`` for ``handle_malformed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from edgeloom.errors import MalformedInputError
from edgeloom.runtime.files import Location, PathLike

QUARANTINE_FOLDER = "_quarantine"
_LINE_CONTEXT_COLUMNS = ("relation", "file_name", "line_no", "line")
_MAX_PREVIEW_CHARS = 200


@dataclass(frozen=True)
class Quarantine:
    """Policy that writes rejected rows to a new Parquet folder."""

    folder: PathLike
    partition_by: tuple[str, ...] = ()


OnMalformed = Literal["error", "drop"] | Quarantine


def get_malformed_policy(
    output_dir: Location, strict: bool = False, table: str | None = None
) -> OnMalformed:
    """Return the default policy: fail if ``strict``, otherwise quarantine under ``output_dir``.

    Jobs that write multiple tables pass ``table`` to give each its own quarantine subfolder.
    """
    folder = output_dir / QUARANTINE_FOLDER
    return "error" if strict else Quarantine(folder / table if table else folder)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(
    df: DataFrame, context_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with a ``reason``. ``context_cols`` defaults to the raw line and its source."""
    if context_cols is None:
        context_cols = [name for name in _LINE_CONTEXT_COLUMNS if name in df.columns]
    return df.filter(col("reason").isNotNull()).select(*context_cols, "reason")


def handle_malformed(
    df: DataFrame, on_malformed: OnMalformed, context_cols: Sequence[str] | None = None
) -> DataFrame:
    """Fail on, drop or quarantine malformed rows, and return the valid rows."""
    if isinstance(on_malformed, Quarantine):
        writer = filter_rejected(df, context_cols).hint("rebalance").write
        writer.partitionBy(*on_malformed.partition_by).parquet(str(on_malformed.folder))
    elif on_malformed == "error":
        bad_row = filter_rejected(df, context_cols).first()
        if bad_row:
            previews = (
                f"{k}={v!r:.{_MAX_PREVIEW_CHARS}}" for k, v in bad_row.asDict().items()
            )
            raise MalformedInputError(", ".join(previews))
    elif on_malformed != "drop":
        raise ValueError(
            f"on_malformed must be 'error', 'drop' or a Quarantine: {on_malformed!r}"
        )
    return filter_accepted(df)
