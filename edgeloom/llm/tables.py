"""Schemas and loader for the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.runtime.files import PathLike

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def load_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``.

    The table is expected to have at least the columns in ``SCHEMAS[name]``.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
