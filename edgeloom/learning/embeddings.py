"""Low-dimensional vertex embeddings of the friendship graph."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
)

from edgeloom.graph.propagation import Graph
from edgeloom.graph.views import friend_arcs
from edgeloom.operators.projection import with_columns_no_pushdown


def person_embeddings(
    knows_edges: DataFrame, dimensions: int = 32, iterations: int = 3, seed: int = 1
) -> DataFrame:
    """Compute a unit-length ``embedding`` per person with a friend, for dot-product similarity.

    Each person starts with a random vector, which every iteration averages with their friends'
    vectors. This is a random projection of the endpoint distribution of short random walks (Chen
    et al., 2019), so members of a community get similar embeddings. Initial vectors are scaled by
    ``1 / sqrt(degree)`` to keep hubs from dominating every embedding.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    vector_sum = expr(f"array({', '.join(f'sum({dim})' for dim in dim_cols)}) AS total")
    coordinates = [
        f"get(vector, {index}) AS {dim}" for index, dim in enumerate(dim_cols)
    ]

    def scale_vector(vector_col: str, factor: Column) -> Column:
        return transform(vector_col, lambda x: (x * factor).cast("float"))

    def average_neighbours(state: DataFrame) -> DataFrame:
        messages = graph.send(state).selectExpr("id", *coordinates)
        aggregated = messages.groupBy("id").agg(vector_sum, count("*").alias("count"))
        return aggregated.select(
            "id", scale_vector("total", 1 / col("count")).alias("vector")
        )

    with Graph(friend_arcs(knows_edges), with_loops=True) as graph:
        indices = sequence(lit(1), lit(dimensions))
        random_vector = transform(indices, lambda index: F.hash(lit(seed), index, "id"))
        initial_vectors = graph.degrees.withColumn("random", random_vector).select(
            "id", scale_vector("random", 1 / sqrt("degree")).alias("vector")
        )
        vectors = graph.iterate(initial_vectors, average_neighbours, iterations)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norm = with_columns_no_pushdown(
        vectors, {"length": greatest(norm, lit(sys.float_info.epsilon))}
    )
    unit_vector = scale_vector("vector", 1 / col("length"))
    return with_norm.select(
        col("id").alias("person_id"), unit_vector.alias("embedding")
    )
