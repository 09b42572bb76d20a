"""Export stored tables to text shards, quarantining rows the format cannot represent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, least, lit, when

from edgeloom.catalog import (
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    PERSON_COLUMNS,
    PERSON_PROPERTIES,
    RELATIONS,
)
from edgeloom.functions.constants import lookup_by_name
from edgeloom.functions.fields import has_reserved_chars, join_fields
from edgeloom.functions.relations import relation_width
from edgeloom.functions.values import as_text, format_time
from edgeloom.operators.properties import attach_properties, collect_properties
from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.quarantine import get_malformed_policy, handle_malformed
from edgeloom.sinks.shards import write_edge_shards, write_table_shards


def export_edges(edges: DataFrame, out: PathLike, *, strict: bool = False) -> Location:
    """Write the rows from ``load_edges`` to ``<out>/<relation>/<relation>_<n>_0.csv``.

    Rows are rejected if an endpoint is null or negative, which a reader would skip or misread, or
    if their relation does not belong in the table they were stored in.
    """
    out = Location(edges.sparkSession, out).require_empty()
    expected_table = lookup_by_name(
        col("relation"), {r.name: r.stored_in for r in RELATIONS}, "string"
    )
    reason = (
        when(~expected_table.eqNullSafe(col("stored_in")), "unexpected_relation")
        .when(col("src").isNull() | col("dst").isNull(), "null_end")
        .when(least("src", "dst") < 0, "negative_id")
    )
    valid_edges = handle_malformed(
        edges.withColumn("reason", reason),
        get_malformed_policy(out, strict),
        edges.columns,
    )

    edge_attribute = coalesce(
        format_time(col("created_at")), col("edge_year").cast("string"), lit("")
    )
    line = concat_ws(
        FIELD_SEPARATOR, "src", "dst", when(relation_width() > 2, edge_attribute)
    )
    write_edge_shards(valid_edges.select("relation", line.alias("line")), out)
    out.mark_complete()
    return out


def export_persons(
    persons: DataFrame,
    property_values: DataFrame,
    out: PathLike,
    *,
    strict: bool = False,
) -> Location:
    """Write persons and their lists from ``stored_property_values`` as merged person shards.

    The format has no escaping, so persons and property values containing a separator or line break
    are rejected, as are null or empty property values. Rejected rows are written to ``persons``
    and ``values`` under ``<out>/_quarantine``.
    """
    out = Location(persons.sparkSession, out).require_empty()

    def validate_rows(df: DataFrame, reason: Column, name: str) -> DataFrame:
        on_malformed = get_malformed_policy(out, strict, name)
        return handle_malformed(
            df.withColumn("reason", reason), on_malformed, df.columns
        )

    text = concat_ws(
        "", *(name for name, data_type in persons.dtypes if data_type == "string")
    )
    persons = validate_rows(
        persons, when(has_reserved_chars(text), "separator_in_text"), "persons"
    )
    value = col("val")
    value_reason = when(value.isNull() | (value == ""), "empty_value").when(
        has_reserved_chars(value, also=LIST_SEPARATOR), "separator_in_value"
    )
    property_values = validate_rows(property_values, value_reason, "values").filter(
        col("person_id").isNotNull()
    )

    property_names = [p.name for p in PERSON_PROPERTIES]
    property_lists = collect_properties(
        property_values, "person_id", property_names, ["ord"]
    )
    merged = attach_properties(persons, property_lists, "person_id")
    column_types = dict(persons.dtypes)
    fields = [as_text(col(name), column_types[name]) for name in PERSON_COLUMNS]
    line = join_fields(
        *fields, *(array_join(name, LIST_SEPARATOR) for name in property_names)
    )
    header = FIELD_SEPARATOR.join([*PERSON_COLUMNS.values(), *property_names])
    write_table_shards(merged.select(line.alias("line")), out, "person", header)
    out.mark_complete()
    return out
