"""Denormalized tables with one row per message, person or friendship."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
)

from edgeloom.graph.views import (
    MESSAGE_KEYS,
    friend_rows,
    home_places,
    message_edges,
    message_kind,
)
from edgeloom.operators.edges import (
    drop_null_ends,
    select_relation_edges,
    symmetrize_edges,
)
from edgeloom.operators.properties import collect_properties
from edgeloom.runtime.files import PathLike
from edgeloom.sinks.tables import write_table

_CONTAINER = "forum_containerOf_post"

# Maps each single-valued message column to its source relations.
_MESSAGE_COLUMNS = {
    "creator_id": ["post_hasCreator_person", "comment_hasCreator_person"],
    "place_id": ["post_isLocatedIn_place", "comment_isLocatedIn_place"],
    "forum_id": [_CONTAINER],
    "parent_post_id": ["comment_replyOf_post"],
    "parent_comment_id": ["comment_replyOf_comment"],
}


def build_message_table(plain_edges: DataFrame) -> DataFrame:
    """Build one wide row per post or comment that has a creator.

    All single-valued relations are pivoted in one aggregation instead of one join each. If such a
    relation has several values for a message, the smallest is used.
    """
    relation = col("relation")
    src = col("src")
    dst = col("dst")
    relation_names = [name for names in _MESSAGE_COLUMNS.values() for name in names]
    points_to_message = relation == _CONTAINER
    attributes = (
        drop_null_ends(plain_edges)
        .filter(relation.isin(relation_names))
        .select(
            when(points_to_message, dst).otherwise(src).alias("message_id"),
            (~relation.startswith("comment_")).alias("is_post"),
            relation,
            when(points_to_message, src).otherwise(dst).alias("value"),
        )
    )

    def aggregate_min(column: str) -> Column:
        return F.min(when(relation.isin(_MESSAGE_COLUMNS[column]), col("value"))).alias(
            column
        )

    messages = attributes.groupBy(*MESSAGE_KEYS).agg(
        *map(aggregate_min, _MESSAGE_COLUMNS)
    )
    tags = message_edges(plain_edges, "hasTag_tag", "tag_id").groupBy(*MESSAGE_KEYS)
    tagged = messages.filter(col("creator_id").isNotNull()).join(
        tags.agg(sort_array(collect_set("tag_id")).alias("tag_ids")),
        MESSAGE_KEYS,
        "left",
    )
    tag_ids = coalesce("tag_ids", array()).alias("tag_ids")
    return tagged.select(message_kind(), "message_id", *_MESSAGE_COLUMNS, tag_ids)


def write_message_table(plain_edges: DataFrame, output_path: PathLike) -> DataFrame:
    """Write the result of ``build_message_table`` partitioned by kind, and return the table."""
    return write_table(build_message_table(plain_edges), output_path, ["kind"])


def build_person_profiles(
    persons: DataFrame,
    plain_edges: DataFrame,
    catalog_edges: DataFrame,
    year_edges: DataFrame,
    dated_edges: DataFrame,
    knows_edges: DataFrame,
) -> DataFrame:
    """Build one record per person with home location and sorted arrays of distinct related ids."""
    friends = symmetrize_edges(friend_rows(knows_edges).select("src", "dst"))
    property_dfs = {
        "interest_ids": select_relation_edges(
            plain_edges, "person_hasInterest_tag", "person_id", "val"
        ),
        "school_ids": select_relation_edges(
            year_edges, "person_studyAt_organisation", "person_id", "val"
        ),
        "employer_ids": select_relation_edges(
            year_edges, "person_workAt_organisation", "person_id", "val"
        ),
        "forum_ids": select_relation_edges(
            dated_edges, "forum_hasMember_person", "val", "person_id"
        ),
        "friend_ids": friends.toDF("person_id", "val"),
    }
    values = reduce(
        DataFrame.unionByName,
        (df.withColumn("property", lit(name)) for name, df in property_dfs.items()),
    )
    id_arrays = collect_properties(
        values, "person_id", list(property_dfs), distinct=True
    )
    locations = (
        persons.select("person_id")
        .distinct()
        .join(home_places(plain_edges, catalog_edges), "person_id", "left")
    )
    profiles = locations.join(id_arrays, "person_id", "left")
    return profiles.withColumns(
        {name: coalesce(name, array()) for name in property_dfs}
    )


def deduplicate_friendships(knows_edges: DataFrame) -> DataFrame:
    """Return one row per pair of friends, with the earliest and latest creation timestamps.

    ``copies`` counts the input rows, and ``both_ways`` is true if both directions are present.
    """
    is_ascending = col("src") < col("dst")
    return (
        friend_rows(knows_edges)
        .groupBy("person_a", "person_b")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("copies"),
            (bool_or(is_ascending) & bool_or(~is_ascending)).alias("both_ways"),
        )
    )
