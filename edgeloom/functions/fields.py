"""Column expressions for parsing and building pipe-delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    rtrim,
    size,
    split,
    substring_index,
    when,
)

from edgeloom.catalog import FIELD_SEPARATOR


def starts_with_digit(line: Column) -> Column:
    """Check whether a line starts with an ASCII digit, which distinguishes edges from headers."""
    # A byte comparison needs no decoding and is pushed down to columnar scans; ':' follows '9'.
    return (line >= "0") & (line < ":")


def first_field(line: Column) -> Column:
    """Return the text before the first separator, or the whole line if there is none."""
    return substring_index(line, FIELD_SEPARATOR, 1)


def second_field(line: Column) -> Column:
    """Return the second field. The line must have at least two fields."""
    return substring_index(
        substring_index(line, FIELD_SEPARATOR, 2), FIELD_SEPARATOR, -1
    )


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split a line, keeping empty fields. With ``limit``, the last field holds the remainder."""
    return split(line, re.escape(FIELD_SEPARATOR), limit)


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return size(split_fields(line))


def drop_trailing_empty_fields(line: Column) -> Column:
    trimmed = rtrim(line, lit(FIELD_SEPARATOR))
    return when(line.endswith(FIELD_SEPARATOR), trimmed).otherwise(line)


def has_two_fields(line: Column) -> Column:
    return line.contains(FIELD_SEPARATOR)


def join_fields(*fields: Column) -> Column:
    """Concatenate fields into a line. Nulls become empty fields to preserve field positions."""
    return concat_ws(
        FIELD_SEPARATOR, *(coalesce(f.cast("string"), lit("")) for f in fields)
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def has_reserved_chars(text: Column, also: str = "") -> Column:
    """Check whether ``text`` contains a separator, a line break or any character in ``also``."""
    return text.rlike(rf"[{re.escape(FIELD_SEPARATOR + also)}\r\n]")
