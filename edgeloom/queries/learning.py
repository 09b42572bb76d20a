"""Queries that train a model on part of the stored graph, save it and run inference."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.graph.views import home_places
from edgeloom.learning import countries, embeddings, forums, friendships
from edgeloom.runtime.scratch import checkpoint, scratch_folder
from edgeloom.sources.tables import load_table, load_tables

# Data held out from training for evaluation: all edges created at or after HELD_OUT_FROM, and
# the country labels of persons whose ID is a multiple of HELD_OUT_EVERY.
HELD_OUT_FROM = datetime(2023, 7, 1)
HELD_OUT_EVERY = 5


def predict_friendships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each person's ten most likely new friends from the graph's historical growth.

    Friendships created at or after ``HELD_OUT_FROM`` are held out for evaluation.
    """
    knows_edges = load_table(spark, sf_dir, "knows_edges")
    model_dir = scratch_folder(spark, "model")
    friendships.train_friendship_model(knows_edges, HELD_OUT_FROM, model_dir)
    return friendships.predict_friendships(knows_edges, HELD_OUT_FROM, model_dir)


def recommend_forums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the ten forums that each person is most likely to join next.

    Memberships created at or after ``HELD_OUT_FROM`` are held out for evaluation.
    """
    dated_edges = load_table(spark, sf_dir, "dated_edges")
    model_dir = scratch_folder(spark, "model")
    forums.train_forum_model(dated_edges, HELD_OUT_FROM, model_dir)
    return forums.recommend_forums(dated_edges, HELD_OUT_FROM, model_dir)


def infer_home_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the home country of every person whose country is unknown or held out.

    This imputes missing values for layouts that partition persons by country.
    """
    labels = home_places(*load_tables(spark, sf_dir, "plain_edges", "catalog_edges"))
    labels = checkpoint(labels.select("person_id", "country_id").dropna())
    train_labels = labels.filter(col("person_id") % HELD_OUT_EVERY != 0)
    input_tables = load_tables(spark, sf_dir, "knows_edges", "person_languages")
    features = checkpoint(countries.build_country_features(train_labels, *input_tables))
    model_dir = scratch_folder(spark, "model")
    countries.train_country_model(features, train_labels, model_dir)

    person_ids = load_table(spark, sf_dir, "persons").select("person_id").distinct()
    unlabelled = person_ids.join(train_labels, "person_id", "left_anti")
    actuals = labels.withColumnRenamed("country_id", "actual_country_id")
    return countries.predict_countries(
        unlabelled.join(actuals, "person_id", "left"), features, model_dir
    )


def person_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 32-dimensional person embeddings that are similar within a community.

    The vectors serve as features for other models and for nearest-neighbour search.
    """
    return embeddings.person_embeddings(load_table(spark, sf_dir, "knows_edges"))
