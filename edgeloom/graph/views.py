"""Shared views of the stored graph: friendships, home locations, likes and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, least, sort_array, when

from edgeloom.catalog import LIKES
from edgeloom.operators.edges import (
    drop_null_ends,
    select_relation_edges,
    symmetrize_edges,
)
from edgeloom.operators.joins import skew_join

# Post and comment ids overlap, so messages need a composite key.
MESSAGE_KEYS = ["message_id", "is_post"]


def friend_rows(knows_edges: DataFrame) -> DataFrame:
    """Drop self-loops and add the smaller id as ``person_a`` and the larger as ``person_b``."""
    return knows_edges.filter(col("src") != col("dst")).withColumns(
        {"person_a": least("src", "dst"), "person_b": greatest("src", "dst")}
    )


def friendships(knows_edges: DataFrame) -> DataFrame:
    """Return one ``person_a``, ``person_b`` row per pair of friends."""
    return friend_rows(knows_edges).select("person_a", "person_b").distinct()


def friend_arcs(knows_edges: DataFrame) -> DataFrame:
    """Return each friendship as two ``src``, ``dst`` rows, one in each direction."""
    return symmetrize_edges(friendships(knows_edges).toDF("src", "dst"))


def home_places(plain_edges: DataFrame, catalog_edges: DataFrame) -> DataFrame:
    """Return ``person_id``, ``town_id`` and a nullable ``country_id``.

    If several towns or countries match, the smallest id is used.
    """
    towns = select_relation_edges(plain_edges, "person_isLocatedIn_place", "person_id")
    countries = select_relation_edges(catalog_edges, "place_isPartOf_place", "town_id")
    return skew_join(
        towns.groupBy("person_id").agg(F.min("dst").alias("town_id")),
        countries.groupBy("town_id").agg(F.min("dst").alias("country_id")),
        "town_id",
        "left",
    )


def interest_sets(plain_edges: DataFrame) -> DataFrame:
    """Return sorted, distinct ``tags`` per ``person_id``. The tag catalog bounds the array size."""
    interests = select_relation_edges(
        plain_edges, "person_hasInterest_tag", "person_id", "tag_id"
    )
    return interests.groupBy("person_id").agg(
        sort_array(collect_set("tag_id")).alias("tags")
    )


def message_edges(plain_edges: DataFrame, suffix: str, target_col: str) -> DataFrame:
    """Return ``post_<suffix>`` and ``comment_<suffix>`` as ``MESSAGE_KEYS`` and ``target_col``."""
    edges = drop_null_ends(plain_edges).filter(
        col("relation").isin(f"post_{suffix}", f"comment_{suffix}")
    )
    is_post = (col("relation") == f"post_{suffix}").alias("is_post")
    return edges.select(
        col("src").alias("message_id"), is_post, col("dst").alias(target_col)
    )


def likes(dated_edges: DataFrame) -> DataFrame:
    """Return post and comment likes as ``liker_id``, ``MESSAGE_KEYS`` and ``liked_at``."""
    relation = col("relation")
    edges = drop_null_ends(dated_edges).filter(relation.isin(*LIKES))
    return edges.select(
        col("src").alias("liker_id"),
        col("dst").alias("message_id"),
        (relation == "person_likes_post").alias("is_post"),
        col("created_at").alias("liked_at"),
    )


def message_kind() -> Column:
    return when(col("is_post"), "post").otherwise("comment").alias("kind")
