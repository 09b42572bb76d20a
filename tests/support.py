"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from edgeloom.catalog import PERSON_PROPERTIES, RELATIONS, VERTEX_LABELS
from edgeloom.operators.joins import BROADCAST_BYTES_SETTING
from edgeloom.runtime.session import ROWS_PER_TASK_SETTING
from edgeloom.sources.tables import SCHEMAS

# Low limits force a few hundred rows through the code paths meant for billions of rows.
TINY_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: 200,
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    row_dicts = [dict(zip(column_types, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, pa.schema(column_types))


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(records, schema), schema)


def make_knows_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return make_df(spark, edges, "src bigint, dst bigint")


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> Path:
    """Write each table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def write_shards(shard_dir: Path, shards: Mapping[str, Iterable[str]]) -> Path:
    shard_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in shards.items():
        (shard_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return shard_dir


def header_only_delivery() -> dict[str, list[str]]:
    """Return one header-only CSV shard for each table in a delivery."""
    return {
        **{f"{relation.name}_0_0.csv": [relation.header] for relation in RELATIONS},
        **{f"{label}_0_0.csv": ["id"] for label in VERTEX_LABELS},
        **{f"{p.table}_0_0.csv": [f"Person.id|{p.name}"] for p in PERSON_PROPERTIES},
    }


def read_shards(shard_dir: Path) -> dict[str, list[str]]:
    """Read the lines of each non-hidden file, in name order. Every line must end with LF."""
    files = sorted(
        f for f in shard_dir.iterdir() if f.is_file() and f.name[0] not in "._"
    )
    contents = {file.name: file.read_bytes().decode() for file in files}
    assert all(text.endswith("\n") for text in contents.values() if text)
    return {name: text.split("\n")[:-1] for name, text in contents.items()}


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> str:
        return repr([value for value in record if not isinstance(value, float)])

    return sorted(map(tuple, records), key=sort_key)


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Compare floats approximately."""
    assert _sort_rows(actual_df.collect()) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in record)
        for record in _sort_rows(expected)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def run_sql(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: Path, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def build_adjacency(edges: Iterable[tuple]) -> dict[int, set[int]]:
    """Build undirected adjacency sets, ignoring null endpoints, duplicates and self-loops."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def compute_hop_distances(
    adjacency: Mapping[int, set[int]], source: int
) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances
