"""Build constant columns from small Python collections."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at
from pyspark.sql.types import ArrayType, DataType, StructType


def constant(value: object, data_type: DataType | str) -> Column:
    """Build a nested literal, sent to the JVM in one call and constant-folded at planning time."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def constant_rows(rows: Iterable[tuple], schema: StructType) -> Column:
    """Build a constant array of structs."""
    return constant(
        [dict(zip(schema.names, row, strict=True)) for row in rows], ArrayType(schema)
    )


def lookup_by_name(
    name: Column, values: Mapping[str, object], value_type: str
) -> Column:
    """Return ``values[name]``, or null if the key is missing."""
    return try_element_at(constant(dict(values), f"map<string, {value_type}>"), name)
