"""Exact counts and degree distributions for sizing a load and planning its indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from edgeloom.operators.edges import drop_null_ends, explode_edge_endpoints
from edgeloom.operators.ranking import top_k
from edgeloom.runtime.scratch import store
from edgeloom.runtime.session import bind_to_small_task_session


def relation_statistics(edges: DataFrame) -> DataFrame:
    """Compute row counts, distinct pair and endpoint counts, and max distinct degrees per relation."""
    edges = bind_to_small_task_session(edges)
    totals = edges.groupBy("relation").agg(
        count("*").alias("total_rows"),
        count_if(isnull("src") | isnull("dst")).alias("null_rows"),
    )
    pairs = drop_null_ends(edges).select("relation", "src", "dst").distinct()
    endpoints = pairs.selectExpr(
        "stack(2, src, true, dst, false) AS (vertex_id, is_source)", "relation"
    )
    degrees = endpoints.groupBy(*endpoints.columns).count()
    out_degree = when(col("is_source"), col("count"))
    in_degree = when(~col("is_source"), col("count"))
    degree_stats = degrees.groupBy("relation").agg(
        F.sum(out_degree).alias("pairs"),
        count(out_degree).alias("sources"),
        count(in_degree).alias("targets"),
        F.max(out_degree).alias("max_out_degree"),
        F.max(in_degree).alias("max_in_degree"),
    )
    return totals.join(degree_stats, "relation", "left").fillna(0)


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Count ``vertices`` by relation, direction and ``degree``, given ``load_edges`` rows.

    Duplicate rows are counted, as in an index. Friendships use the single direction ``both``. The
    cumulative sum processes one row per distinct degree, so at most sqrt(2 * row count) rows.
    """
    direction = when(col("stored_in") == "knows_edges", "both").otherwise(
        col("direction")
    )
    endpoints = explode_edge_endpoints(
        drop_null_ends(bind_to_small_task_session(edges))
    ).withColumn("direction", direction)
    degrees = endpoints.groupBy("vertex_id", "relation", "direction").agg(
        count("*").alias("degree")
    )
    counts = degrees.groupBy("relation", "direction", "degree").agg(
        count("*").alias("vertices")
    )
    degree_window = Window.partitionBy("relation", "direction").orderBy(desc("degree"))
    return counts.withColumn("vertices_at_least", F.sum("vertices").over(degree_window))


def degree_quantiles(
    edges: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank ``degree`` percentiles per relation and direction.

    Uses the degree histogram, which is smaller than a quantile sketch and gives exact results.
    """
    group_keys = ["relation", "direction"]
    total = F.max("vertices_at_least").over(Window.partitionBy(*group_keys))
    histogram = degree_histogram(edges).withColumn("total", total)
    cumulative_count = col("total") - col("vertices_at_least") + col("vertices")
    with_percentiles = histogram.withColumn("pct", explode(lit(list(percentiles))))
    return (
        with_percentiles.filter(100 * cumulative_count >= col("pct") * col("total"))
        .groupBy(*group_keys, "pct")
        .agg(F.min("degree").alias("degree"), F.max("total").alias("vertices"))
    )


def top_degree_vertices(edges: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-degree vertices per relation and side, with their ``edge_share``.

    For a large delivery, apply ``bind_to_small_task_session`` to the lines before parsing them,
    because parsed edges are expensive to count.
    """
    # The third stacked row has a null side, which gives the relation total in the same pass.
    endpoints = expr("stack(3, 'src', src, 'dst', dst) AS (side, vertex_id)")
    by_endpoint = edges.select("relation", endpoints).groupBy(
        "relation", "side", "vertex_id"
    )
    counts = store(by_endpoint.agg(count("*").alias("edges")))
    top_vertices = top_k(counts, ["relation", "side"], [desc("edges"), "vertex_id"], k)
    share = col("edges") / F.max("edges").over(Window.partitionBy("relation"))
    return top_vertices.select(
        "relation", "side", "rank_no", "vertex_id", "edges", share.alias("edge_share")
    ).filter(col("side").isNotNull())
