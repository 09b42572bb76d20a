"""Compressed sparse row (CSR) layout, which in-memory graph engines load without sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from edgeloom.operators.edges import drop_null_ends
from edgeloom.operators.numbering import add_running_totals
from edgeloom.plans.table_index import write_columnar_index
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_count
from edgeloom.sinks.ordered import Layout
from edgeloom.sinks.tables import write_table


def write_compressed_rows(edges: DataFrame, output_path: PathLike) -> DataFrame:
    """Write the graph in CSR layout and return the offsets table.

    Edges go to ``<output_path>/edges/<relation>``, sorted by source, and offsets go to
    ``<output_path>/offsets``. A source's edges are the ``degree`` rows starting at ``first_edge``,
    a zero-based offset across all files of the relation. Files are evenly sized, since offsets
    allow a vertex's edges to span files.
    """
    output_path = Location(edges.sparkSession, output_path)
    edges = drop_null_ends(edges)
    write_columnar_index(edges, output_path / "edges", "src", Layout.EVEN_FILES)

    by_source = edges.groupBy("relation", "src")
    degrees, row_count = checkpoint_with_count(
        by_source.agg(count("*").alias("degree"))
    )
    offsets = add_running_totals(
        degrees, ["relation"], ["src"], {"stop": col("degree")}, row_count
    )
    first_edge = (col("stop") - col("degree")).alias("first_edge")
    return write_table(
        offsets.select("relation", "src", first_edge, "degree"), output_path / "offsets"
    )
