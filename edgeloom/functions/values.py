"""Parse and format ids, years, dates and timestamps. Parsers return null on any format mismatch.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_dt_interval,
    octet_length,
    replace,
    rpad,
    substring,
    substring_index,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    return is_full_match(text, "[0-9]+")


def parse_id(text: Column) -> Column:
    """Parse ASCII digits that fit a signed 64-bit integer. ``007`` parses as 7."""
    return when(is_digits(text), text.try_cast("bigint"))


def parse_year(text: Column) -> Column:
    return when(is_full_match(text, "[0-9]{4}"), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-ddTHH:mm:ss.SSS±hhmm`` format and convert it to UTC."""
    local_time = substring(text, 1, 23).try_cast("timestamp_ntz")
    offset = substring(text, 24, 5).try_cast("int")
    offset_interval = make_dt_interval(
        hours=(offset / 100).cast("int"), mins=offset % 100
    )
    well_formed = is_full_match(
        text, f"{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}"
    )
    return when(well_formed, local_time - offset_interval)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS+0000``, truncated to milliseconds."""
    # date_format would use the session time zone and shift timestamps that fall in a DST gap.
    text = timestamp.cast("string")
    seconds = substring_index(text, ".", 1)
    millis = rpad(substring(text, octet_length(seconds) + 2, 3), 3, "0")
    return concat(replace(seconds, lit(" "), lit("T")), lit("."), millis, lit("+0000"))


def as_text(value: Column, data_type: str) -> Column:
    """Serialize a value of the given Spark type to the shard text format."""
    return format_time(value) if data_type == "timestamp_ntz" else value.cast("string")


def utc_time(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a literal that is comparable with stored timestamps."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
