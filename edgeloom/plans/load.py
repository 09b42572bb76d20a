"""Load delivered text shards into typed Parquet tables.

Lines that do not match the schema are written to ``<out>/_quarantine/<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.quarantine import get_malformed_policy
from edgeloom.sinks.tables import write_table
from edgeloom.sources.edges import scan_edges
from edgeloom.sources.vertices import scan_persons


def load_typed_edges(
    spark: SparkSession, source: PathLike, out: PathLike, *, strict: bool = False
) -> DataFrame:
    """Write all relations to ``<out>/edges``, partitioned by relation, and return that table."""
    out = Location(spark, out)
    edges = scan_edges(
        spark,
        source,
        typed=True,
        on_malformed=get_malformed_policy(out, strict, "edges"),
    )
    return write_table(edges, out / "edges", ["relation"])


def load_typed_persons(
    spark: SparkSession, source: PathLike, out: PathLike, *, strict: bool = False
) -> DataFrame:
    """Write the person shards to ``<out>/persons`` and return that table."""
    out = Location(spark, out)
    persons = scan_persons(spark, source, get_malformed_policy(out, strict, "persons"))
    return write_table(persons, out / "persons")
