"""Predict a person's country of residence from their languages and their friends' countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    lit,
    log,
    log1p,
    lower,
    min_by,
    struct,
    trim,
)

from edgeloom.graph.views import friend_arcs
from edgeloom.operators.joins import skew_join
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_metric
from edgeloom.sinks.tables import write_table

# Dirichlet smoothing: pseudocounts added per country, following the global feature distribution.
_PRIOR_PSEUDOCOUNT = 50


def build_country_features(
    labels: DataFrame, knows_edges: DataFrame, languages: DataFrame
) -> DataFrame:
    """Build language and friend-country features as ``person_id``, ``clue`` and ``times`` rows.

    ``clue`` is the feature name and ``times`` its count. ``labels`` has ``person_id`` and
    ``country_id``. Labels held out of it do not leak into the features.
    """
    friends = skew_join(
        friend_arcs(knows_edges), labels.toDF("dst", "country_id"), "dst"
    )
    country_counts = friends.groupBy("src", "country_id").count()
    friend_features = country_counts.select(
        "src", format_string("friend in %d", "country_id"), "count"
    )
    language = lower(trim("lang"))
    language_features = languages.filter(
        col("person_id").isNotNull() & (language != "")
    ).select("person_id", concat(lit("speaks "), language), lit(1))
    return friend_features.union(language_features.distinct()).toDF(
        "person_id", "clue", "times"
    )


def train_country_model(
    features: DataFrame, labels: DataFrame, model_path: PathLike
) -> None:
    """Train and save a sparse multinomial naive Bayes model, omitting unseen feature-country pairs.

    ``<model_path>/clues`` has the ``lift`` of each feature per country. ``<model_path>/countries``
    has each country's ``residents`` count and ``dilution``, a normalization penalty applied per
    feature occurrence, whether or not the feature was observed for that country.
    """
    model_path = Location(features.sparkSession, model_path)
    counts = skew_join(features, labels, "person_id").groupBy("clue", "country_id")
    counts, total = checkpoint_with_metric(
        counts.agg(F.sum("times").alias("times")), F.sum("times")
    )
    feature_priors = counts.groupBy("clue").agg(
        (F.sum("times") / (total or 1)).alias("share")
    )
    lift = log1p(col("times") / (_PRIOR_PSEUDOCOUNT * col("share"))).alias("lift")
    write_table(
        counts.join(feature_priors, "clue").select("clue", "country_id", lift),
        model_path / "clues",
    )

    residents = labels.groupBy("country_id").agg(count("*").alias("residents"))
    log_normalizer = log1p(F.sum("times") / _PRIOR_PSEUDOCOUNT).alias("dilution")
    countries = residents.join(
        counts.groupBy("country_id").agg(log_normalizer), "country_id", "left"
    )
    write_table(countries.fillna({"dilution": 0.0}), model_path / "countries")


def predict_countries(
    persons: DataFrame, features: DataFrame, model_path: PathLike
) -> DataFrame:
    """Add ``predicted_country_id`` to a DataFrame of distinct persons.

    Falls back to the most common country when none of a person's features are in the model.
    """
    model_path = Location(persons.sparkSession, model_path)
    lifts = model_path.spark.read.parquet((model_path / "clues").for_reading)
    countries = model_path.spark.read.parquet((model_path / "countries").for_reading)
    features = features.join(persons, "person_id", "left_semi")
    totals = features.groupBy("person_id").agg(F.sum("times").alias("clues"))
    grouped_lifts = skew_join(features, lifts, "clue").groupBy(
        "person_id", "country_id"
    )
    support = grouped_lifts.agg(F.sum(col("times") * col("lift")).alias("support"))
    log_odds = log("residents") + col("support") - col("clues") * col("dilution")
    top_country = min_by("country_id", struct(-log_odds.cast("float"), "country_id"))
    candidates = skew_join(support, countries, "country_id").join(totals, "person_id")
    predictions = candidates.groupBy("person_id").agg(top_country.alias("likeliest"))

    fallback_country = (
        countries.orderBy(desc("residents"), "country_id").select("country_id").limit(1)
    )
    predicted_country = coalesce("likeliest", fallback_country.scalar()).alias(
        "predicted_country_id"
    )
    return persons.join(predictions, "person_id", "left").select(
        *persons.columns, predicted_country
    )
