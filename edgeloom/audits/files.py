"""Line-level audits of delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from edgeloom.catalog import EDGE_SHARDS, LIST_SEPARATOR
from edgeloom.functions.fields import (
    count_fields,
    drop_trailing_empty_fields,
    first_field,
    has_two_fields,
    starts_with_digit,
)
from edgeloom.functions.relations import relation_header, relation_width, table_of_file
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import checkpoint
from edgeloom.runtime.session import bind_to_small_task_session, rows_per_group
from edgeloom.sources.edges import edge_lines
from edgeloom.sources.properties import property_lines
from edgeloom.sources.vertices import parse_vertices


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Count the edge, malformed and skipped lines in each file.

    ``header_state`` is ``ok``, ``missing`` or ``other``. Files that match no relation are not read
    by any job, so only their ``total_lines`` is reported.
    """
    line = col("line")
    is_data = col("fields").isNotNull()
    first_line = col("opening")
    line_counts = lines.groupBy(
        "file_name",
        when(starts_with_digit(line), count_fields(line)).alias("fields"),
        when(col("line_no") == 1, line).alias("opening"),
    ).count()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    with_relation = line_counts.withColumn("relation", table_of_file(EDGE_SHARDS))
    file_stats = with_relation.groupBy("file_name", "relation").agg(
        F.sum("count").alias("total_lines"),
        count_lines_where(is_data).alias("data_lines"),
        count_lines_where(col("fields") == relation_width()).alias("edges"),
        bool_or(first_line == relation_header()).alias("opens_with_header"),
        bool_or(starts_with_digit(first_line)).alias("opens_with_data"),
    )
    audit_columns = {
        "relation": col("relation"),
        "header_state": when(col("opens_with_header"), "ok")
        .when(col("opens_with_data"), "missing")
        .otherwise("other"),
        "edges": col("edges"),
        "malformed": col("data_lines") - col("edges"),
        "skipped": col("total_lines") - col("data_lines"),
    }
    has_relation = col("relation") != ""
    return file_stats.withColumns(
        {k: when(has_relation, v) for k, v in audit_columns.items()}
    ).select(
        "file_name",
        "relation",
        "header_state",
        "total_lines",
        "edges",
        "malformed",
        "skipped",
    )


def audit_source_order(lines: DataFrame) -> DataFrame:
    """Report, per relation, whether each source vertex's edges are contiguous in the input.

    ``split_sources`` counts sources with multiple runs; ``needs_index`` is true if there are any.
    Runs are counted in bounded-size blocks, subtracting one wherever a run spans a block boundary.
    """
    lines = bind_to_small_task_session(lines)
    block_keys = ["relation", "file_name", "block"]
    src = col("src")
    edges = edge_lines(lines.filter(has_two_fields(col("line")))).withColumns(
        {
            "block": floor(col("line_no") / rows_per_group(lines.sparkSession)),
            "src": first_field(col("line")),
        }
    )
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    adjacent_sources = {
        "above": lag(src).over(block_window),
        "below": lead(src).over(block_window),
    }
    block_runs = checkpoint(
        edges.withColumns(adjacent_sources)
        .groupBy(*block_keys, "src")
        .agg(
            count("*").alias("edges"),
            count_if(~src.eqNullSafe(col("above"))).alias("runs"),
            bool_or(isnull("above")).alias("opens"),
            bool_or(isnull("below")).alias("closes"),
        )
    )

    blocks = block_runs.filter("opens OR closes").groupBy(*block_keys)
    boundaries = blocks.agg(
        max_by(src, "opens").alias("src"), max_by(src, "closes").alias("last")
    )
    previous_src = lag("last").over(
        Window.partitionBy("relation").orderBy("file_name", "block")
    )
    run_corrections = boundaries.withColumn("runs", when(previous_src == src, -1))
    per_source = (
        block_runs.unionByName(run_corrections, allowMissingColumns=True)
        .groupBy("relation", "src")
        .agg(F.sum("edges").alias("edges"), F.sum("runs").alias("runs"))
    )
    report = per_source.groupBy("relation").agg(
        F.sum("edges").alias("edges"),
        count("*").alias("sources"),
        F.sum("runs").alias("runs"),
        count_if(col("runs") > 1).alias("split_sources"),
    )
    return report.withColumn("needs_index", col("split_sources") > 0)


def report_merge_losses(lines: DataFrame, vertex_lines: DataFrame) -> DataFrame:
    """Report the property lines that the person merge would drop, truncate or make ambiguous.

    Unmatched person ids are found by aggregation. There are normally few, so no lines are shuffled.
    """
    persons, properties = parse_vertices(vertex_lines, ["person"]), property_lines(
        lines
    )
    person_ids, referenced_ids = (
        df.select("vertex_id", lit(is_person).alias("is_person"))
        for df, is_person in ((persons, True), (properties, False))
    )
    ids = (
        person_ids.union(referenced_ids)
        .groupBy("vertex_id")
        .agg((~bool_or("is_person")).alias("is_unknown"))
    )
    properties = lookup_join(properties, ids.filter("is_unknown"), "vertex_id")
    line = col("line")
    field_count = count_fields(drop_trailing_empty_fields(line))
    reason = (
        when(col("line_no") == 1, when(starts_with_digit(line), "taken_as_header"))
        .when(field_count < 2, "malformed")
        .when(col("is_unknown"), "no_person")
        .when(field_count > 2, "surplus_fields")
        .when(col("val").contains(LIST_SEPARATOR), "separator_in_value")
    )
    report = properties.select("file_name", "line_no", "line", reason.alias("reason"))
    return report.filter(col("reason").isNotNull())
