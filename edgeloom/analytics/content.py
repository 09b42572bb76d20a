"""Reports on tags and forums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, desc, lag, struct, trunc, when

from edgeloom.graph.views import MESSAGE_KEYS, likes, message_edges
from edgeloom.operators.cooccurrence import top_partners
from edgeloom.operators.edges import select_relation_edges
from edgeloom.operators.joins import skew_join
from edgeloom.operators.ranking import top_k
from edgeloom.runtime.scratch import checkpoint


def related_tags(plain_edges: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` co-occurring tags for each tag, ranked by shared ``messages``."""
    message_tags = message_edges(plain_edges, "hasTag_tag", "member").distinct()
    memberships = checkpoint(
        message_tags.select(struct(*MESSAGE_KEYS).alias("group"), "member")
    )
    return top_partners(memberships, k).toDF(
        "tag_id", "rank_no", "related_tag_id", "messages"
    )


def monthly_top_tags(
    dated_edges: DataFrame, plain_edges: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most liked tags per month, with the prior month's ``previous_likes``.

    Likes are pre-aggregated by message and month, so a viral post joins to its tags once per month.
    """
    likes_by_liker = likes(dated_edges).dropna().groupBy(*MESSAGE_KEYS, "liker_id")
    like_months = likes_by_liker.agg(
        trunc(F.min("liked_at").cast("date"), "month").alias("month_start")
    )
    per_message = like_months.groupBy(*MESSAGE_KEYS, "month_start").count()
    tags = message_edges(plain_edges, "hasTag_tag", "tag_id").distinct()
    per_tag = skew_join(tags, per_message, MESSAGE_KEYS).groupBy(
        "tag_id", "month_start"
    )

    tag_window = Window.partitionBy("tag_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(tag_window) == add_months(
        "month_start", -1
    )
    previous_likes = when(is_consecutive, lag("likes").over(tag_window)).otherwise(0)
    counts = per_tag.agg(F.sum("count").alias("likes")).withColumn(
        "previous_likes", previous_likes
    )
    return top_k(counts, ["month_start"], [desc("likes"), "tag_id"], k).select(
        "month_start", "rank_no", "tag_id", "likes", "previous_likes"
    )


def forum_activity(plain_edges: DataFrame, dated_edges: DataFrame) -> DataFrame:
    """Count the members, posts, posts by members, likes and distinct likers of each forum."""
    members = select_relation_edges(
        dated_edges, "forum_hasMember_person", "forum_id", "person_id"
    ).distinct()
    posts = select_relation_edges(
        plain_edges, "forum_containerOf_post", "forum_id", "post_id"
    ).distinct()
    creators = select_relation_edges(
        plain_edges, "post_hasCreator_person", "post_id", "person_id"
    ).distinct()
    post_likes = select_relation_edges(
        dated_edges, "person_likes_post", "person_id", "post_id"
    ).distinct()

    def count_by_forum(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("forum_id").agg(count("*").alias(alias))

    authored_posts = skew_join(posts, creators, "post_id")
    member_posts = skew_join(
        authored_posts, members, ["forum_id", "person_id"], "left_semi"
    )
    per_liker = (
        skew_join(post_likes, posts, "post_id").groupBy("forum_id", "person_id").count()
    )
    like_counts = per_liker.groupBy("forum_id").agg(
        F.sum("count").alias("likes"), count("*").alias("likers")
    )
    return (
        count_by_forum(members, "members")
        .join(count_by_forum(posts, "posts"), "forum_id", "full")
        .join(
            count_by_forum(member_posts.drop("person_id").distinct(), "member_posts"),
            "forum_id",
            "left",
        )
        .join(like_counts, "forum_id", "left")
        .fillna(0)
    )
