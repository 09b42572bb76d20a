"""Rollups over the tag class hierarchy, which may contain multiple parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode

from edgeloom.operators.edges import select_relation_edges
from edgeloom.operators.joins import LookupTable
from edgeloom.runtime.scratch import checkpoint_with_count, store
from edgeloom.runtime.session import bind_to_small_task_session, compute_task_count


def transitive_closure(pairs: DataFrame) -> DataFrame:
    """Return all ``lower``, ``upper`` pairs connected by a path. ``pairs`` must be reflexive.

    Each iteration self-joins the pairs found so far, doubling the depth covered.
    """
    closure, size = checkpoint_with_count(pairs.select("lower", "upper").distinct())
    prev_size = 0
    while size != prev_size:
        paths = closure.toDF("lower", "middle").join(
            closure.toDF("middle", "upper"), "middle"
        )
        prev_size = size
        closure, size = checkpoint_with_count(paths.select("lower", "upper").distinct())
    return closure


def tag_class_rollup(catalog_edges: DataFrame, plain_edges: DataFrame) -> DataFrame:
    """Count the distinct ``classes``, ``tags`` and ``posts`` in each class and its descendants."""
    subclasses = select_relation_edges(
        catalog_edges, "tagclass_isSubclassOf_tagclass", "lower", "upper"
    )
    types = select_relation_edges(
        catalog_edges, "tag_hasType_tagclass", "tag_id", "lower"
    )
    classes = types.select("lower").union(
        subclasses.select(explode(array("lower", "upper")))
    )
    closure = transitive_closure(subclasses.union(classes.select("lower", "lower")))

    tags = types.join(closure, "lower").select("upper", "tag_id").distinct()
    tagged_posts = select_relation_edges(
        plain_edges, "post_hasTag_tag", "post_id", "tag_id"
    )
    # Join posts to their classes after the shuffle, with partitions sized for the join fan-out.
    class_lookup = LookupTable(tags)
    joined_count = class_lookup.join_to(tagged_posts, "tag_id", "inner").count()
    num_tasks = compute_task_count(plain_edges.sparkSession, joined_count)
    by_post = (
        bind_to_small_task_session(tagged_posts)
        .distinct()
        .repartition(num_tasks, "post_id")
    )
    posts = (
        class_lookup.join_to(by_post, "tag_id", "inner")
        .select("upper", "post_id")
        .distinct()
    )

    def count_by_class(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(col("upper").alias("class_id")).agg(
            count("*").alias(output_col)
        )

    return (
        count_by_class(closure, "classes")
        .join(count_by_class(tags, "tags"), "class_id", "left")
        .join(store(count_by_class(posts, "posts")), "class_id", "left")
        .fillna(0)
    )
