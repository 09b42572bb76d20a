"""Data quality checks for constraints that are not enforced on the stored graph."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    stack,
    trim,
    when,
)

from edgeloom.catalog import LIKES, MEMBERSHIP, RELATIONS
from edgeloom.functions.relations import lookup_by_relation_no
from edgeloom.graph.communities import connected_components
from edgeloom.operators.edges import compact_edges, drop_null_ends
from edgeloom.operators.joins import skew_join
from edgeloom.runtime.session import compute_task_count

# Each rule is a vertex label and the (relation, side) pairs whose edges must total one per vertex.
CardinalityRule = tuple[str, Sequence[tuple[str, str]]]
CARDINALITY_RULES: Mapping[str, CardinalityRule] = {
    "post_creator": ("Post", [("post_hasCreator_person", "src")]),
    "post_place": ("Post", [("post_isLocatedIn_place", "src")]),
    "post_forum": ("Post", [("forum_containerOf_post", "dst")]),
    "comment_creator": ("Comment", [("comment_hasCreator_person", "src")]),
    "comment_place": ("Comment", [("comment_isLocatedIn_place", "src")]),
    "comment_parent": (
        "Comment",
        [("comment_replyOf_post", "src"), ("comment_replyOf_comment", "src")],
    ),
    "forum_moderator": ("Forum", [("forum_hasModerator_person", "src")]),
}


def cardinality_violations(
    plain_edges: DataFrame, rules: Mapping[str, CardinalityRule] = CARDINALITY_RULES
) -> DataFrame:
    """Return vertices that have zero or multiple distinct ``neighbours`` under a rule.

    A vertex exists if any plain relation references it. All rules are checked in one aggregation.
    """
    relations = [r for r in RELATIONS if r.stored_in == "plain_edges"]
    labels = sorted({label for label, _ in rules.values()})
    label_nos = {label: i for i, label in enumerate(labels)}
    rule_nos = {
        pair: i for i, (_, pairs) in enumerate(rules.values()) for pair in pairs
    }

    def side_cols(side: str) -> list[Column]:
        label_no = lookup_by_relation_no(
            [label_nos.get(r.label(side)) for r in relations], "int"
        )
        rule_no = lookup_by_relation_no(
            [rule_nos.get((r.name, side)) for r in relations], "int"
        )
        return [label_no, col(side), rule_no]

    stacked = stack(lit(2), *side_cols("src"), *side_cols("dst")).alias(
        "label_no", "vertex_id", "rule_no"
    )
    num_tasks = compute_task_count(plain_edges.sparkSession, 2 * plain_edges.count())
    edges = compact_edges(plain_edges, relations).repartition(
        num_tasks, "src", "dst", "relation_no"
    )
    endpoints = edges.distinct().select(stacked).filter(col("label_no").isNotNull())
    by_vertex = endpoints.repartition(num_tasks, "label_no", "vertex_id").groupBy(
        "label_no", "vertex_id"
    )
    counts = by_vertex.agg(
        *(
            when(col("label_no") == label_nos[label], count_if(col("rule_no") == i))
            for i, (label, _) in enumerate(rules.values())
        )
    ).toDF("label_no", "vertex_id", *rules)
    unpivoted = counts.unpivot("vertex_id", list(rules), "rule_name", "neighbours")
    return unpivoted.filter(col("neighbours") != 1).select(
        "rule_name", "vertex_id", "neighbours"
    )


def find_edges_before_signup(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Count the likes, memberships and friendships dated before sign-up, per relation and person.

    ``edges`` are the dated and friendship rows of ``load_edges``. A friendship is checked against
    both of its endpoints.
    """
    relation = col("relation")
    src = col("src")
    dst = col("dst")
    person_ids = (
        when(relation.isin(*LIKES), array(src))
        .when(relation == MEMBERSHIP, array(dst))
        .when(col("stored_in") == "knows_edges", array_distinct(array(src, dst)))
    )
    person_edges = drop_null_ends(edges).withColumn("person_id", explode(person_ids))
    signups = persons.groupBy("person_id").agg(
        F.min("created_at").alias("signed_up_at")
    )
    early_edges = skew_join(person_edges, signups, "person_id").filter(
        "created_at < signed_up_at"
    )
    return early_edges.groupBy("relation", "person_id", "signed_up_at").agg(
        count("*").alias("early_edges"), F.min("created_at").alias("earliest_at")
    )


def find_shared_email_groups(person_emails: DataFrame) -> DataFrame:
    """Group possible duplicate persons that are transitively linked by shared email addresses.

    Matching ignores case and surrounding spaces. ``group_id`` is the group's smallest id. Each
    person is linked only to the smallest id per address, so the cost stays linear even for widely
    shared addresses.
    """
    address = lower(trim("email")).alias("address")
    emails = person_emails.select(address, col("person_id").alias("src")).filter(
        "address != ''"
    )
    min_ids = emails.groupBy("address").agg(F.min("src").alias("dst"))
    groups = connected_components(skew_join(emails, min_ids, "address"))
    return groups.toDF("person_id", "group_id", "group_size")
