"""Run all data quality audits on a delivery to help decide whether to load it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from edgeloom.audits import files, identities
from edgeloom.catalog import EDGE_SHARDS, PROPERTY_SHARDS, VERTEX_SHARDS
from edgeloom.functions.relations import table_of_file
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.tables import write_table
from edgeloom.sources.text import read_lines, read_numbered_lines, session_for_text


def audit_delivery(spark: SparkSession, source: PathLike, out: PathLike) -> DataFrame:
    """Audit ``source``, write each report to ``<out>/<audit>``, and return their row counts."""
    spark = session_for_text(spark, source)
    out = Location(spark, out).require_empty()
    read = partial(read_numbered_lines, spark, source)
    all_lines, vertex_lines, property_lines = run_concurrently(
        spark, read, partial(read, VERTEX_SHARDS), partial(read, PROPERTY_SHARDS)
    )
    other_lines = all_lines.filter(
        table_of_file([*VERTEX_SHARDS, *PROPERTY_SHARDS]) == ""
    )
    edge_lines = read_lines(spark, source, EDGE_SHARDS)
    audits = {
        "edge_file_audit": partial(files.audit_edge_files, other_lines),
        "source_order_audit": partial(files.audit_source_order, all_lines),
        "merge_loss_report": partial(
            files.report_merge_losses, property_lines, vertex_lines
        ),
        "dangling_edges": partial(identities.dangling_edges, edge_lines, vertex_lines),
        "duplicate_edges": partial(identities.duplicate_edges, edge_lines),
        "duplicate_vertices": partial(identities.duplicate_vertices, vertex_lines),
        "id_spelling_conflicts": partial(identities.id_spelling_conflicts, edge_lines),
    }

    def run_audit(name: str) -> DataFrame:
        report = write_table(audits[name](), out / name)
        return report.agg(lit(name).alias("audit"), count("*").alias("report_rows"))

    row_counts = run_concurrently(spark, *(partial(run_audit, name) for name in audits))
    out.mark_complete()
    return reduce(DataFrame.union, row_counts)
