"""Change detection between an incoming delivery and the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from edgeloom.catalog import KNOWS
from edgeloom.operators.edges import drop_null_ends, orient_edges
from edgeloom.sinks.quarantine import filter_accepted
from edgeloom.sources.edges import TYPED_EDGE_COLUMNS, parse_typed_edges


def summarize_delivery_changes(
    edge_lines: DataFrame, stored_edges: DataFrame
) -> DataFrame:
    """Count the new, unchanged (re-sent) and changed pairs in a delivery, per relation.

    ``stored_edges`` is the output of ``load_edges``. A pair has changed if its earliest timestamp
    or year differs between the two inputs. Lines that fail type validation are excluded, and
    friendships are treated as undirected.
    """
    existing, incoming = (
        edges.select(*TYPED_EDGE_COLUMNS, lit(is_stored).alias("stored"))
        for edges, is_stored in (
            (drop_null_ends(stored_edges), True),
            (filter_accepted(parse_typed_edges(edge_lines)), False),
        )
    )
    stored = col("stored")
    same_time, same_year = (
        F.min(when(stored, value)).eqNullSafe(F.min(when(~stored, value)))
        for value in (col("created_at"), col("edge_year"))
    )
    pairs = (
        orient_edges(existing.union(incoming), col("relation") == KNOWS)
        .groupBy("relation", "src", "dst")
        .agg(
            bool_or(stored).alias("stored"),
            bool_or(~stored).alias("delivered"),
            (same_time & same_year).alias("same"),
        )
    )
    by_relation = pairs.filter("delivered").groupBy("relation")
    return by_relation.agg(
        count_if(~stored).alias("new_pairs"),
        count_if(stored & col("same")).alias("resent_pairs"),
        count_if(stored & ~col("same")).alias("changed_pairs"),
    )
