"""Single-source shortest paths over the friendship graph, with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    struct,
    when,
)

from edgeloom.graph.contraction import bridge_chains
from edgeloom.graph.propagation import Graph, is_own, own
from edgeloom.graph.views import friend_arcs, friendships, interest_sets
from edgeloom.operators.edges import symmetrize_edges
from edgeloom.operators.joins import skew_join
from edgeloom.runtime.scratch import checkpoint, store


def shortest_distances(arcs: DataFrame, start: int | None) -> DataFrame:
    """Return the ``id`` and shortest ``distance`` of every vertex reachable from ``start``.

    ``arcs`` must be materialized and symmetric, and every ``cost`` positive. If ``start`` is None,
    the highest-degree vertex is used, with ties broken by smallest id. The search runs between the
    junctions of the contracted graph, and only those whose distance just decreased propagate it.
    Vertices in chains and trees get their distances in one final step.
    """
    ids = arcs.select(col("src").alias("id"))
    candidates = ids if start is None else ids.filter(col("id") == start)
    source = candidates.groupBy("id").count().orderBy(desc("count"), "id").limit(1)
    source = checkpoint(source.select("id"))

    current = own("distance")
    best = least(current, F.min(col("distance") + col("cost")))
    aggs = [best.alias("distance"), (~best.eqNullSafe(current)).alias("changed")]
    contracted = (
        bridge_chains(arcs, source).filter(col("src") != col("dst")).drop("via")
    )
    with Graph(contracted, with_loops=True) as graph:

        def step(state: DataFrame) -> DataFrame:
            return (
                graph.send(state)
                .filter(is_own() | col("changed"))
                .groupBy("id")
                .agg(*aggs)
            )

        state, changes = (
            source.withColumns({"distance": lit(0.0), "changed": lit(True)}),
            1,
        )
        while changes:
            state, changes = graph.advance(state, step, count_if("changed"))
        return graph.iterate(state.withColumn("changed", lit(True)), step, 1).drop(
            "changed"
        )


def hop_distances(knows_edges: DataFrame, start: int | None = None) -> DataFrame:
    """Return each person's minimum ``hops`` from ``start`` and their predecessor, ``via_id``.

    Ties between predecessors are broken by smallest id. Both are null for unreachable persons.
    """
    arcs = store(friend_arcs(knows_edges).withColumn("cost", lit(1)))
    hops = shortest_distances(arcs, start).selectExpr(
        "id AS person_id", "int(distance) AS hops"
    )
    neighbour_hops = skew_join(arcs, hops.toDF("src", "their_hops"), "src", "left")
    predecessors = neighbour_hops.groupBy(col("dst").alias("person_id")).agg(
        F.min(struct("their_hops", "src"))["src"].alias("via_id")
    )
    via_id = when(col("hops") > 0, col("via_id")).alias("via_id")
    return predecessors.join(hops, "person_id", "left").select(
        "person_id", "hops", via_id
    )


def weighted_distances(
    knows_edges: DataFrame, plain_edges: DataFrame, start: int | None = None
) -> DataFrame:
    """Return the shortest ``distance`` from ``start`` with edge cost 1 / (1 + shared interests)."""
    interests = interest_sets(plain_edges)
    edges = friendships(knows_edges).toDF("src", "dst")
    for side in ("src", "dst"):
        edges = skew_join(edges, interests.toDF(side, f"{side}_tags"), side, "left")
    shared_count = coalesce(array_size(array_intersect("src_tags", "dst_tags")), lit(0))
    weighted_edges = edges.select("src", "dst", (1 / (1 + shared_count)).alias("cost"))
    distances = shortest_distances(store(symmetrize_edges(weighted_edges)), start)
    return distances.withColumnRenamed("id", "person_id")
