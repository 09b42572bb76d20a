"""PageRank centrality over the graph of likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from edgeloom.graph.propagation import Graph
from edgeloom.graph.views import MESSAGE_KEYS, likes, message_edges
from edgeloom.operators.joins import skew_join


def like_links(dated_edges: DataFrame, plain_edges: DataFrame) -> DataFrame:
    """Return distinct ``src``, ``dst`` arcs from liker to message creator, excluding self-loops."""
    likers = likes(dated_edges).select(*MESSAGE_KEYS, col("liker_id").alias("src"))
    creators = message_edges(plain_edges, "hasCreator_person", "dst").distinct()
    links = skew_join(likers, creators, MESSAGE_KEYS).select("src", "dst")
    return links.filter(col("src") != col("dst")).distinct()


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``person_id`` in ``links``, which must be distinct.

    Scores sum to 1. Teleport mass and the scores of dangling vertices are redistributed uniformly.
    """
    with Graph(links) as graph:
        targets = graph.arcs.select(col("dst").alias("id"), lit(None).alias("degree"))
        vertices, num_vertices = graph.settle(
            graph.degrees.union(targets)
            .groupBy("id")
            .agg(F.max("degree").alias("degree"))
        )
        zero_inflow = vertices.withColumn("inflow", lit(0.0))
        contribution = (damping * col("score") / col("degree")).alias("inflow")
        aggs = [F.max("degree").alias("degree"), F.sum("inflow").alias("inflow")]

        state = vertices.withColumn("score", lit(1 / max(num_vertices, 1)))
        for _ in range(iterations if num_vertices else 0):
            messages = graph.send(state.select("id", contribution)).select(
                "id", "inflow"
            )
            inflows = zero_inflow.unionByName(messages, allowMissingColumns=True)
            state, total_inflow = graph.settle(
                inflows.groupBy("id").agg(*aggs), F.sum("inflow")
            )
            state = state.withColumn(
                "score", col("inflow") + (1 - total_inflow) / num_vertices
            )
    return state.select(col("id").alias("person_id"), "score")
