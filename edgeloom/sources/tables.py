"""Schemas and loaders for a data folder's Parquet tables: the stored graph and an archived delivery."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgeloom.catalog import KNOWS
from edgeloom.runtime.files import PathLike

LINES_SCHEMA = "file_name string, line_no bigint, line string"
_ENDPOINT_FIELDS = "src bigint, dst bigint"
_TIMESTAMP_FIELDS = "created_at timestamp_ntz, loaded_at timestamp_ntz"

SCHEMAS = {
    "edge_lines": LINES_SCHEMA,
    "vertex_lines": LINES_SCHEMA,
    "property_lines": LINES_SCHEMA,
    "plain_edges": f"relation string, {_ENDPOINT_FIELDS}",
    "dated_edges": f"relation string, {_ENDPOINT_FIELDS}, {_TIMESTAMP_FIELDS}",
    "year_edges": f"relation string, {_ENDPOINT_FIELDS}, edge_year int",
    "knows_edges": f"{_ENDPOINT_FIELDS}, {_TIMESTAMP_FIELDS}",
    "catalog_edges": f"relation string, {_ENDPOINT_FIELDS}",
    "persons": (
        "person_id bigint, first_name string, last_name string, gender string, birthday date, "
        "created_at timestamp_ntz, about string"
    ),
    "person_emails": "person_id bigint, ord bigint, email string",
    "person_languages": "person_id bigint, ord bigint, lang string",
}

EDGE_TABLES = (
    "plain_edges",
    "dated_edges",
    "year_edges",
    "knows_edges",
    "catalog_edges",
)


def load_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(
    spark: SparkSession, data_dir: PathLike, *names: str
) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def load_edges(
    spark: SparkSession, data_dir: PathLike, names: Sequence[str] = EDGE_TABLES
) -> DataFrame:
    """Union the named edge tables. Each row has its ``relation`` and its source table in ``stored_in``."""

    def load_with_source(name: str) -> DataFrame:
        table = load_table(spark, data_dir, name).withColumn("stored_in", lit(name))
        return (
            table.withColumn("relation", lit(KNOWS)) if name == "knows_edges" else table
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(load_with_source, names),
    )
