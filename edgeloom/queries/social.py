"""Queries about persons, friends, tags and forums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.analytics import content, feeds, people, similarity
from edgeloom.queries.sql_views import WITH_DELIVERY, WITH_GRAPH
from edgeloom.sources.tables import load_table, load_tables


def recent_likers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 persons who most recently liked each author's messages.

    Used to populate notifications for all authors in one batch.
    """
    tables = load_tables(spark, sf_dir, "dated_edges", "plain_edges", "knows_edges")
    return people.recent_likers(*tables)


RECENT_LIKERS_SQL = f"""{WITH_GRAPH},
latest AS (
    SELECT * FROM likes JOIN creators USING (kind, message_id) WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY person_id, liker_id ORDER BY created_at DESC, kind, message_id) = 1)
SELECT l.person_id,
    (row_number() OVER (PARTITION BY l.person_id ORDER BY created_at DESC, liker_id))::INT
        AS rank_no,
    liker_id, kind, message_id, created_at AS liked_at, friend_id IS NOT NULL AS is_friend
FROM latest AS l LEFT JOIN arcs ON arcs.person_id = l.person_id AND friend_id = liker_id
QUALIFY rank_no <= 20"""


def friend_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 latest posts and comments by each person's friends in the delivery.

    Used to populate home feeds for all persons in one batch.
    """
    return feeds.build_friend_feeds(
        *load_tables(spark, sf_dir, "edge_lines", "vertex_lines")
    )


FRIEND_FEEDS_SQL = f"""{WITH_DELIVERY},
friends AS (
    SELECT unnest([src, dst]) AS person_id, unnest([dst, src]) AS friend_id FROM delivered_edges
    WHERE relation = 'person_knows_person' AND dst NOT IN ('', src)),
messages AS (
    SELECT vertex_label AS kind, vertex_id AS message_id, min(as_time) AS created_at
    FROM vertex_fields WHERE line_no > 1 AND name = 'creationDate' AND as_time IS NOT NULL
    GROUP BY ALL)
SELECT person_id,
    (row_number() OVER (PARTITION BY person_id ORDER BY created_at DESC, kind, message_id))::INT
        AS rank_no,
    kind, message_id, created_at
FROM (
    SELECT DISTINCT person_id, messages.* FROM messages
    JOIN delivered_edges ON relation = kind || '_hasCreator_person' AND src = message_id
    JOIN friends ON friend_id = dst)
QUALIFY rank_no <= 20"""


def friend_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's top 10 non-friends, ranked by mutual friend count.

    Counts are exact and include high-degree mutual friends (supernodes).
    """
    return people.suggest_friends(load_table(spark, sf_dir, "knows_edges"))


FRIEND_SUGGESTIONS_SQL = f"""{WITH_GRAPH},
two_hops AS (
    SELECT a.person_id, b.friend_id, count(*) AS mutual_friends
    FROM arcs AS a JOIN arcs AS b ON a.friend_id = b.person_id AND a.person_id <> b.friend_id
    GROUP BY ALL)
SELECT person_id,
    (row_number() OVER (PARTITION BY person_id ORDER BY mutual_friends DESC, friend_id))::INT
        AS rank_no,
    friend_id AS candidate_id, mutual_friends
FROM two_hops ANTI JOIN arcs USING (person_id, friend_id) QUALIFY rank_no <= 10"""


def friend_reply_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the replies exchanged between each pair of friends.

    The counts serve as edge weights, so path searches can prefer friends who interact.
    """
    return people.friend_reply_weights(
        *load_tables(spark, sf_dir, "knows_edges", "plain_edges")
    )


FRIEND_REPLY_WEIGHTS_SQL = f"""{WITH_GRAPH},
authors AS (SELECT kind, message_id, min(person_id) AS author FROM creators GROUP BY ALL),
replies AS (
    SELECT least(a.author, b.author) AS person_id, greatest(a.author, b.author) AS friend_id, b.kind
    FROM plain JOIN authors AS a ON a.kind = 'comment' AND a.message_id = src
    JOIN authors AS b ON relation = 'comment_replyOf_' || b.kind AND b.message_id = dst)
SELECT person_id AS person_a, friend_id AS person_b,
    count(*) FILTER (kind = 'post') AS post_replies,
    count(*) FILTER (kind = 'comment') AS comment_replies
FROM arcs LEFT JOIN replies USING (person_id, friend_id)
WHERE person_id < friend_id GROUP BY ALL"""


def country_friendships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count friendships within and between countries.

    The counts give the edge cut of partitioning the graph by country.
    """
    tables = load_tables(spark, sf_dir, "knows_edges", "plain_edges", "catalog_edges")
    return people.country_friendships(*tables)


COUNTRY_FRIENDSHIPS_SQL = f"""{WITH_GRAPH}
SELECT least(a.country_id, b.country_id) AS country_a,
    greatest(a.country_id, b.country_id) AS country_b,
    count(*) // 2 AS friendships, count(DISTINCT friend_id) AS people
FROM arcs JOIN homes AS a USING (person_id) JOIN homes AS b ON b.person_id = friend_id
WHERE a.country_id IS NOT NULL AND b.country_id IS NOT NULL GROUP BY ALL"""


def employer_referrals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the employers of each person's friends, excluding the person's own employers.

    Each row includes a referral contact: the friend with the longest tenure there.
    """
    return people.employer_referrals(
        *load_tables(spark, sf_dir, "knows_edges", "year_edges")
    )


EMPLOYER_REFERRALS_SQL = f"""{WITH_GRAPH},
jobs AS (
    SELECT src AS worker, dst AS organisation_id, min(edge_year) AS since
    FROM stored WHERE relation = 'person_workAt_organisation' GROUP BY ALL)
SELECT person_id, organisation_id, count(*) AS friends,
    first(friend_id ORDER BY since NULLS LAST, friend_id) AS contact_id, min(since) AS work_from
FROM arcs JOIN jobs ON worker = friend_id
WHERE NOT EXISTS (
    SELECT 1 FROM jobs AS own
    WHERE own.worker = person_id AND own.organisation_id = jobs.organisation_id)
GROUP BY ALL"""


def related_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 tags that most often co-occur with each tag on a message.

    Used for tag suggestions and search query expansion.
    """
    return content.related_tags(load_table(spark, sf_dir, "plain_edges"))


RELATED_TAGS_SQL = f"""{WITH_GRAPH}
SELECT tag_id,
    (row_number() OVER (PARTITION BY tag_id ORDER BY messages DESC, related_tag_id))::INT
        AS rank_no,
    related_tag_id, messages
FROM (
    SELECT a.tag_id, b.tag_id AS related_tag_id, count(*) AS messages
    FROM message_tags AS a JOIN message_tags AS b USING (kind, message_id)
    WHERE a.tag_id <> b.tag_id GROUP BY ALL)
QUALIFY rank_no <= 10"""


def monthly_top_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most liked tags per month with their previous month's like counts.

    The month-over-month comparison shows which topics are trending.
    """
    return content.monthly_top_tags(
        *load_tables(spark, sf_dir, "dated_edges", "plain_edges")
    )


MONTHLY_TOP_TAGS_SQL = f"""{WITH_GRAPH},
monthly AS (
    SELECT month_start, tag_id, count(*) AS likes FROM (
        SELECT kind, message_id, liker_id, date_trunc('month', min(created_at))::DATE AS month_start
        FROM likes WHERE created_at IS NOT NULL GROUP BY ALL)
    JOIN message_tags USING (kind, message_id) GROUP BY ALL)
SELECT m.month_start,
    (row_number() OVER (PARTITION BY m.month_start ORDER BY m.likes DESC, m.tag_id))::INT
        AS rank_no,
    m.tag_id, m.likes, coalesce(earlier.likes, 0) AS previous_likes
FROM monthly AS m LEFT JOIN monthly AS earlier
ON earlier.tag_id = m.tag_id AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
QUALIFY rank_no <= 10"""


def forum_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each forum's members, posts, posts by members, likes and distinct likers.

    These metrics distinguish active forums from those with members but no activity.
    """
    return content.forum_activity(
        *load_tables(spark, sf_dir, "plain_edges", "dated_edges")
    )


FORUM_ACTIVITY_SQL = f"""{WITH_GRAPH},
joined AS (
    SELECT DISTINCT src AS forum, dst AS person_id
    FROM dated WHERE relation = 'forum_hasMember_person'),
contained AS (
    SELECT src AS forum, 'post' AS kind, dst AS message_id
    FROM plain WHERE relation = 'forum_containerOf_post'),
liked AS (
    SELECT DISTINCT forum, message_id, liker_id FROM contained JOIN likes USING (kind, message_id))
SELECT forum_id,
    (SELECT count(*) FROM joined WHERE forum = forum_id) AS members,
    (SELECT count(*) FROM contained WHERE forum = forum_id) AS posts,
    (SELECT count(DISTINCT message_id)
        FROM contained JOIN creators USING (kind, message_id) JOIN joined USING (forum, person_id)
        WHERE forum = forum_id) AS member_posts,
    (SELECT count(*) FROM liked WHERE forum = forum_id) AS likes,
    (SELECT count(DISTINCT liker_id) FROM liked WHERE forum = forum_id) AS likers
FROM (SELECT forum AS forum_id FROM joined UNION SELECT forum FROM contained)"""


def approx_similar_interests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of persons whose interests have a Jaccard similarity of at least 0.6.

    Such pairs are likely friends or duplicate accounts. There are no false negatives.
    """
    return similarity.similar_interests(load_table(spark, sf_dir, "plain_edges"))


APPROX_SIMILAR_INTERESTS_SQL = f"""{WITH_GRAPH},
interests AS (
    SELECT src AS person_id, dst AS tag_id, count(*) OVER (PARTITION BY src) AS size
    FROM plain WHERE relation = 'person_hasInterest_tag' QUALIFY size >= 5)
SELECT person_a, person_b, shared, shared / (sizes - shared) AS similarity FROM (
    SELECT a.person_id AS person_a, b.person_id AS person_b, a.size + b.size AS sizes,
        count(*) AS shared
    FROM interests AS a JOIN interests AS b USING (tag_id)
    WHERE a.person_id < b.person_id GROUP BY ALL)
WHERE 5 * shared >= 3 * (sizes - shared)"""
