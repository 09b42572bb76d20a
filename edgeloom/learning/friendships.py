"""Link prediction for the friendship graph.

The log odds of a friendship are a multiple of the log mutual friend count, plus one term for each
of the two persons. A person's candidates can therefore be ranked by mutual friend count times a
weight that depends only on the candidate, which allows an exact top-k over all friends of friends.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, log, log1p

from edgeloom.analytics.people import friends_of_friends
from edgeloom.functions.values import utc_time
from edgeloom.graph.views import friend_rows
from edgeloom.learning.shortlists import recommend_top_k
from edgeloom.operators.edges import symmetrize_edges
from edgeloom.operators.joins import skew_join
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint, checkpoint_with_metric
from edgeloom.runtime.session import child_session, bind_to_session
from edgeloom.sinks.tables import write_table

HORIZON = timedelta(days=180)
FEATURES = ["mutual", "own_friends", "their_friends", "own_pace", "their_pace"]
# Keep the mutual friends coefficient positive, even if a small training set suggests otherwise.
_MIN_MUTUAL_WEIGHT = 0.25
_PAIR_KEYS = ["person_id", "candidate_id"]


def train_friendship_model(
    knows_edges: DataFrame,
    cutoff: datetime,
    model_path: PathLike,
    examples_per_person: int = 50,
) -> None:
    """Fit and save a logistic regression using only friendships created before ``cutoff``.

    Candidates are friends of friends as of ``cutoff - HORIZON``, labelled by whether they became
    friends before ``cutoff``. ``examples_per_person`` caps the training examples and does not
    affect scoring. Unless both classes are present, the model ranks by mutual friend count.
    """
    arcs = checkpoint(_arcs_before(knows_edges, cutoff))
    feature_cutoff = cutoff - HORIZON
    is_historical = col("first_at") < utc_time(feature_cutoff)
    history = arcs.filter(is_historical)
    positives = (
        arcs.filter(~is_historical)
        .select("src", "dst", lit(1.0))
        .toDF(*_PAIR_KEYS, "label")
    )
    candidates = _generate_candidates(
        history, _activity_features(history, feature_cutoff), examples_per_person
    )
    labelled = (
        candidates.join(positives, _PAIR_KEYS, "left")
        .select(*FEATURES, "label")
        .fillna(0.0)
    )
    # Candidates are already partitioned by person, so only the much smaller label side is shuffled.
    copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": False}
    examples, has_both_classes = checkpoint_with_metric(
        bind_to_session(labelled, child_session(arcs.sparkSession, copartition_conf)),
        F.max("label") != F.min("label"),
    )

    weights = {"intercept": 0.0, **dict.fromkeys(FEATURES, 0.0), "mutual": 1.0}
    if has_both_classes:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            examples
        )
        lr_model = LogisticRegression(maxIter=15, regParam=1e-4, tol=1e-4).fit(vectors)
        weights = dict(
            zip(weights, [lr_model.intercept, *lr_model.coefficients], strict=True)
        )
        weights["mutual"] = max(weights["mutual"], _MIN_MUTUAL_WEIGHT)
    weight_cols = [lit(float(weight)).alias(name) for name, weight in weights.items()]
    write_table(
        arcs.sparkSession.range(1, numPartitions=1).select(*weight_cols), model_path
    )


def predict_friendships(
    knows_edges: DataFrame, cutoff: datetime, model_path: PathLike, k: int = 10
) -> DataFrame:
    """Return the ``k`` most likely new friends for each person with a friend before ``cutoff``.

    ``score`` is the probability predicted by the saved model. If a person has too few friends of
    friends, backfill with the highest-degree persons, with negative scores.
    """
    spark = knows_edges.sparkSession
    weights = spark.read.parquet(Location(spark, model_path).for_reading).first()
    log_odds = sum(
        (weights[name] * col(name) for name in FEATURES), lit(weights.intercept)
    )

    arcs = checkpoint(_arcs_before(knows_edges, cutoff))
    activity = _activity_features(arcs, cutoff)
    candidate_term = sum(
        weights[f"their_{name}"] * log1p(name) for name in ("friends", "pace")
    )
    candidates = _generate_candidates(
        arcs, activity, k, exp(candidate_term / weights.mutual)
    )
    recommendations = recommend_top_k(
        candidates.select(*_PAIR_KEYS, 1 / (1 + exp(-log_odds))).toDF(
            "person_id", "item_id", "score"
        ),
        arcs.select("src", "dst")
        .union(activity.select("src", "src"))
        .toDF("person_id", "item_id"),
        activity.select("src", "friends").toDF("item_id", "popularity"),
        k,
    )
    return recommendations.withColumnRenamed("item_id", "candidate_id")


def _arcs_before(knows_edges: DataFrame, cutoff: datetime) -> DataFrame:
    prior_edges = friend_rows(knows_edges.filter(col("created_at") < utc_time(cutoff)))
    earliest = prior_edges.groupBy("person_a", "person_b").agg(F.min("created_at"))
    return symmetrize_edges(earliest.toDF("src", "dst", "first_at"))


def _activity_features(arcs: DataFrame, as_of: datetime) -> DataFrame:
    is_recent = col("first_at") >= utc_time(as_of - HORIZON)
    return checkpoint(
        arcs.groupBy("src").agg(
            count("*").alias("friends"), count_if(is_recent).alias("pace")
        )
    )


def _generate_candidates(
    arcs: DataFrame, activity: DataFrame, k: int, weight: Column | None = None
) -> DataFrame:
    """Return ``FEATURES`` for each person's top ``k`` candidates who are not yet friends.

    Candidates are ranked by mutual friend count, multiplied by ``weight`` if given.
    """
    candidate_weights = (
        None
        if weight is None
        else activity.select("src", weight).toDF("member", "appeal")
    )
    candidates = friends_of_friends(arcs.select("src", "dst"), k, candidate_weights)
    candidate_activity = activity.toDF("candidate_id", "their_friends", "their_pace")
    candidates = skew_join(candidates, candidate_activity, "candidate_id")
    # Each person has at most ``k`` rows, so this join has no hot keys.
    candidates = candidates.join(
        activity.toDF("person_id", "own_friends", "own_pace"), "person_id"
    )
    log_counts = [
        log1p(name).alias(name) for name in FEATURES if name in candidates.columns
    ]
    return candidates.select(
        *_PAIR_KEYS, log("mutual_friends").alias("mutual"), *log_counts
    )
