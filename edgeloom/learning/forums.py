"""Recommend forums based on communities of persons with shared memberships.

Communities (the ``circle`` column) are found by label propagation on the bipartite person-forum
graph. A forum's score for a person is the fraction of their community that has joined it, weighted
by the recency of its memberships. The score depends only on community and forum, so the model is
no larger than the membership table, and a person's top forums are exactly the highest-ranked ones
in their community that they have not joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, struct

from edgeloom.catalog import MEMBERSHIP
from edgeloom.functions.values import utc_time
from edgeloom.graph.propagation import Graph
from edgeloom.learning.shortlists import recommend_top_k
from edgeloom.operators.edges import drop_null_ends
from edgeloom.operators.joins import skew_join
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.pairs import join_top_ranked
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint, checkpoint_with_count
from edgeloom.sinks.tables import write_table

_HALF_LIFE_DAYS = 180
# Decimal sums are exact, so the model and tie-breaking are independent of row order.
_FRACTION_TYPE = "decimal(8, 7)"


def train_forum_model(
    dated_edges: DataFrame, cutoff: datetime, model_path: PathLike, iterations: int = 10
) -> None:
    """Detect communities from memberships created before ``cutoff`` and save the model.

    ``<model_path>/persons`` has each person's community, ``<model_path>/lists`` has the scored and
    ranked forums per community, and ``<model_path>/forums`` has each forum's size and freshness.
    """
    model_path = Location(dated_edges.sparkSession, model_path)
    memberships = checkpoint(_memberships_before(dated_edges, cutoff))
    age_days = datediff(utc_time(cutoff).cast("date"), col("joined_at").cast("date"))
    freshness = avg(F.pow(0.5, age_days / _HALF_LIFE_DAYS).cast(_FRACTION_TYPE)).cast(
        "double"
    )
    forums = memberships.groupBy("forum_id").agg(
        count("*").alias("members"), freshness.alias("freshness")
    )
    forums = write_table(forums, model_path / "forums")
    persons = write_table(
        _detect_communities(memberships, iterations), model_path / "persons"
    )

    member_counts = (
        skew_join(memberships, persons, "person_id")
        .groupBy("circle", "forum_id")
        .count()
    )
    community_sizes = persons.groupBy("circle").agg(count("*").alias("size"))
    enriched = skew_join(
        skew_join(member_counts, forums, "forum_id"), community_sizes, "circle"
    )
    negated_score = (-col("count") / col("size") * col("freshness")).alias("loss")
    scored, row_count = checkpoint_with_count(
        enriched.select("circle", "forum_id", negated_score)
    )
    ranked = number_rows(scored, ["circle"], ["loss", "forum_id"], "seat_no", row_count)
    write_table(
        ranked.withColumn("score", -col("loss")).drop("loss"), model_path / "lists"
    )


def recommend_forums(
    dated_edges: DataFrame, cutoff: datetime, model_path: PathLike, k: int = 10
) -> DataFrame:
    """Return the top ``k`` forums that each person in the saved model has not yet joined.

    If a community has too few forums, backfill with the most popular others, with negative scores.
    """
    model_path = Location(dated_edges.sparkSession, model_path)
    persons, rankings, forums = (
        model_path.spark.read.parquet((model_path / name).for_reading)
        for name in ("persons", "lists", "forums")
    )
    memberships = _memberships_before(dated_edges, cutoff).drop("joined_at")
    excluded = checkpoint(memberships.toDF("person_id", "item_id"))
    candidate_limits = excluded.groupBy("person_id").agg(
        (count("*") + k).alias("wanted")
    )
    candidates = join_top_ranked(
        persons.join(candidate_limits, "person_id"), rankings, ["circle"]
    )
    popularity = forums.select("forum_id", col("members") * col("freshness"))
    recommendations = recommend_top_k(
        candidates.withColumnRenamed("forum_id", "item_id").join(
            excluded, excluded.columns, "left_anti"
        ),
        excluded,
        popularity.toDF("item_id", "popularity"),
        k,
    )
    return recommendations.withColumnRenamed("item_id", "forum_id")


def _detect_communities(memberships: DataFrame, iterations: int) -> DataFrame:
    """Assign each person a community (``circle``) using weighted label propagation.

    Large forums are down-weighted because they carry little information about their members.
    """
    member_count = col("degree")
    forum_weight = (
        ((member_count - 1) / F.pow(member_count, 1.5))
        .cast(_FRACTION_TYPE)
        .alias("say")
    )

    def propagate_labels(graph: Graph, vertices: DataFrame) -> DataFrame:
        grouped_messages = graph.send(vertices).groupBy("id", "label")
        label_weights = grouped_messages.agg(
            F.sum("say").alias("say"), count("*").alias("votes")
        )
        top_label = F.min(struct(-col("say"), "label"))["label"].alias("label")
        return label_weights.groupBy("id").agg(
            top_label, F.sum("votes").alias("degree")
        )

    arcs = memberships.select("forum_id", "person_id")
    with Graph(arcs.toDF("src", "dst")) as to_persons, Graph(
        arcs.toDF("dst", "src")
    ) as to_forums:

        def update_labels(persons: DataFrame) -> DataFrame:
            forums = propagate_labels(
                to_forums, persons.select("id", "label", lit(1).alias("say"))
            )
            return propagate_labels(
                to_persons, forums.select("id", "label", forum_weight)
            )

        initial_labels = propagate_labels(
            to_persons,
            to_persons.degrees.select("id", col("id").alias("label"), forum_weight),
        )
        return (
            to_persons.iterate(initial_labels, update_labels, iterations - 1)
            .drop("degree")
            .toDF("person_id", "circle")
        )


def _memberships_before(dated_edges: DataFrame, cutoff: datetime) -> DataFrame:
    is_prior_membership = (col("relation") == MEMBERSHIP) & (
        col("created_at") < utc_time(cutoff)
    )
    return (
        drop_null_ends(dated_edges.filter(is_prior_membership))
        .groupBy(col("dst").alias("person_id"), col("src").alias("forum_id"))
        .agg(F.min("created_at").alias("joined_at"))
    )
