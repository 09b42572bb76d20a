"""Reports on persons and their friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from edgeloom.graph.views import (
    MESSAGE_KEYS,
    friend_arcs,
    friendships,
    home_places,
    likes,
    message_edges,
    message_kind,
)
from edgeloom.operators.cooccurrence import top_partners
from edgeloom.operators.edges import drop_null_ends, select_relation_edges
from edgeloom.operators.joins import skew_join
from edgeloom.operators.ranking import top_k
from edgeloom.runtime.scratch import checkpoint

_PAIR_KEYS = ["person_a", "person_b"]


def recent_likers(
    dated_edges: DataFrame, plain_edges: DataFrame, knows_edges: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most recent likers of each author's messages.

    Each of an author's top ``k`` likers is also in the top ``k`` of the message they liked last, so
    every message is pruned to ``k`` likers before the join, however popular it is.
    """
    latest_first = [desc("liked_at"), "liker_id"]
    dated_likes = likes(dated_edges).filter(col("liked_at").isNotNull())
    per_liker = dated_likes.groupBy(*MESSAGE_KEYS, "liker_id").agg(
        F.max("liked_at").alias("liked_at")
    )
    top_likers = top_k(per_liker, MESSAGE_KEYS, latest_first, k).drop("rank_no")
    creators = message_edges(plain_edges, "hasCreator_person", "person_id").distinct()

    # On timestamp ties, prefer comments, then the smaller id. NOT reverses the order for max_by.
    sort_key = struct("liked_at", ~col("is_post"), bitwise_not("message_id"))
    latest_likes = (
        skew_join(creators, top_likers, MESSAGE_KEYS)
        .groupBy("person_id", "liker_id")
        .agg(
            max_by(struct(message_kind(), "message_id", "liked_at"), sort_key).alias(
                "like"
            )
        )
    )
    ranked = top_k(
        latest_likes.select("person_id", "liker_id", "like.*"),
        ["person_id"],
        latest_first,
        k,
    )
    id_cols = ["person_id", "liker_id"]
    paired = ranked.withColumns(
        {"person_a": least(*id_cols), "person_b": greatest(*id_cols)}
    )
    friends = friendships(knows_edges).withColumn("is_friend", lit(True))
    return (
        paired.join(friends, _PAIR_KEYS, "left")
        .fillna({"is_friend": False})
        .select(
            "person_id",
            "rank_no",
            "liker_id",
            "kind",
            "message_id",
            "liked_at",
            "is_friend",
        )
    )


def friends_of_friends(
    arcs: DataFrame, k: int, appeals: DataFrame | None = None
) -> DataFrame:
    """Compute ``suggest_friends`` from checkpointed ``friend_arcs``.

    See ``top_partners`` for ``appeals``.
    """
    suggestions = top_partners(
        arcs.toDF("group", "member"), k, appeals=appeals, exclude_own_groups=True
    )
    return suggestions.toDF("person_id", "rank_no", "candidate_id", "mutual_friends")


def suggest_friends(knows_edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each person's top ``k`` non-friends by mutual friend count, including hub vertices."""
    return friends_of_friends(checkpoint(friend_arcs(knows_edges)), k)


def friend_reply_weights(knows_edges: DataFrame, plain_edges: DataFrame) -> DataFrame:
    """Count the direct replies to each other's posts and comments for each pair of friends."""
    creators = message_edges(plain_edges, "hasCreator_person", "author")
    authors = creators.groupBy(*MESSAGE_KEYS).agg(F.min("author").alias("author"))
    repliers = authors.filter(~col("is_post")).select(
        col("message_id").alias("comment_id"), col("author").alias("replier")
    )
    post_replies, comment_replies = (
        select_relation_edges(
            plain_edges, f"comment_replyOf_{kind}", "comment_id", "message_id"
        ).withColumn("is_post", lit(kind == "post"))
        for kind in ("post", "comment")
    )
    replies = skew_join(
        post_replies.union(comment_replies).distinct(), repliers, "comment_id"
    )
    counts = (
        skew_join(replies, authors, MESSAGE_KEYS)
        .groupBy(
            least("replier", "author").alias("person_a"),
            greatest("replier", "author").alias("person_b"),
        )
        .agg(
            count_if("is_post").alias("post_replies"),
            count_if(~col("is_post")).alias("comment_replies"),
        )
    )
    return friendships(knows_edges).join(counts, _PAIR_KEYS, "left").fillna(0)


def country_friendships(
    knows_edges: DataFrame, plain_edges: DataFrame, catalog_edges: DataFrame
) -> DataFrame:
    """Count ``friendships`` and the distinct ``people`` in them, within and between countries."""
    countries = (
        home_places(plain_edges, catalog_edges)
        .select("person_id", "country_id")
        .dropna()
    )
    pairs = friendships(knows_edges)
    for side in "ab":
        pairs = skew_join(
            pairs, countries.toDF(f"person_{side}", f"home_{side}"), f"person_{side}"
        )
    endpoints = pairs.select(
        least("home_a", "home_b").alias("country_a"),
        greatest("home_a", "home_b").alias("country_b"),
        explode(array(*_PAIR_KEYS)).alias("person_id"),
    )
    per_person = endpoints.groupBy("person_id", "country_a", "country_b").count()
    return per_person.groupBy("country_a", "country_b").agg(
        expr("sum(count) div 2").alias("friendships"), count("*").alias("people")
    )


def employer_referrals(knows_edges: DataFrame, year_edges: DataFrame) -> DataFrame:
    """Find organisations that employ a person's friends but not the person.

    The longest-serving friend is returned as the contact.
    """
    referral_keys = ["person_id", "organisation_id"]
    employment = year_edges.filter(col("relation") == "person_workAt_organisation")
    jobs = (
        drop_null_ends(employment)
        .groupBy(col("src").alias("contact_id"), col("dst").alias("organisation_id"))
        .agg(F.min("edge_year").alias("work_from"))
    )
    friends = friend_arcs(knows_edges).toDF("person_id", "contact_id")
    earliest_hire = F.min(struct(col("work_from").isNull(), "work_from", "contact_id"))
    referrals = (
        skew_join(friends, jobs, "contact_id")
        .groupBy(*referral_keys)
        .agg(
            count("*").alias("friends"),
            earliest_hire["contact_id"].alias("contact_id"),
            earliest_hire["work_from"].alias("work_from"),
        )
    )
    return referrals.join(
        jobs.drop("work_from").toDF(*referral_keys), referral_keys, "left_anti"
    )
