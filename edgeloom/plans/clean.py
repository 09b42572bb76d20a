"""Remove invalid and duplicate edges from delivered shards so a strict loader accepts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from edgeloom.audits.identities import find_unknown_endpoints
from edgeloom.operators.joins import lookup_join, skew_join
from edgeloom.operators.skew import flag_possible_duplicates
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.quarantine import (
    filter_accepted,
    get_malformed_policy,
    filter_rejected,
    handle_malformed,
)
from edgeloom.sinks.shards import write_edge_shards
from edgeloom.sources.edges import edge_lines, parse_edges

_EDGE_KEY = ("relation", "src", "dst")
_LINE_POSITION_COLUMNS = ("file_name", "line_no")


def find_invalid_edges(lines: DataFrame, vertex_lines: DataFrame) -> DataFrame:
    """Return the numbered edge ``lines`` a strict loader would reject, with the first ``reason``.

    Invalid ids and duplicate pairs are found by aggregation. They are normally rare, so their
    lines can be selected with broadcast joins instead of shuffling all lines.
    """
    edges = parse_edges(lines)
    unknown_endpoints, flagged = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint(
            find_unknown_endpoints(filter_accepted(edges), vertex_lines)
        ),
        lambda: flag_possible_duplicates(edges, _EDGE_KEY),
    )
    for side in ("src", "dst"):
        unknown_ids = unknown_endpoints.filter(col("side") == side).select(
            "relation", col("vertex_id").alias(side), lit(True).alias(f"unknown_{side}")
        )
        flagged = lookup_join(flagged, unknown_ids, ["relation", side])
    endpoint_reason = (
        when(col("dst") == "", "empty_target")
        .when(col("unknown_src"), "unknown_source")
        .when(col("unknown_dst"), "unknown_target")
    )
    validated = flagged.withColumn("reason", coalesce("reason", endpoint_reason))
    candidates = checkpoint(
        validated.filter(col("reason").isNotNull() | col("may_repeat"))
    )

    first_positions = (
        filter_accepted(candidates)
        .groupBy(*_EDGE_KEY)
        .agg(F.min(struct(*_LINE_POSITION_COLUMNS)).alias("first"))
    )
    duplicate_reason = when(
        struct(*_LINE_POSITION_COLUMNS) > col("first"), "repeated_pair"
    )
    joined = skew_join(candidates, first_positions, _EDGE_KEY, "left")
    return filter_rejected(
        joined.withColumn("reason", coalesce("reason", duplicate_reason))
    )


def clean_edge_shards(
    lines: DataFrame, vertex_lines: DataFrame, out: PathLike
) -> Location:
    """Write the valid edges in a delivery's numbered ``lines`` to a flat folder of shards.

    Pairs are deduplicated, keeping the first occurrence by file name and line number. Rejected
    lines are written to ``<out>/_quarantine`` with their position and reason.
    """
    out = Location(lines.sparkSession, out).require_empty()
    invalid_edges = checkpoint(find_invalid_edges(lines, vertex_lines))
    handle_malformed(invalid_edges, get_malformed_policy(out))
    valid_edges = lookup_join(
        edge_lines(lines),
        invalid_edges.select(*_LINE_POSITION_COLUMNS),
        _LINE_POSITION_COLUMNS,
        "left_anti",
    )
    write_edge_shards(valid_edges, out, flat=True)
    out.mark_complete()
    return out
