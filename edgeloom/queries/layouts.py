"""Queries that convert the stored graph into layouts for other data stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgeloom.layouts import adjacency, compressed_rows, dense_ids, records, subsets
from edgeloom.queries.sql_views import WITH_GRAPH
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.runtime.session import bind_to_session, small_task_session
from edgeloom.sinks.tables import write_table
from edgeloom.sources.tables import load_edges, load_table, load_tables

SNAPSHOT_CUTOFF = datetime(2023, 7, 1)


def knows_simple_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stored friendships to one row per pair.

    The counts show how much deduplication would shrink an undirected index.
    """
    return records.deduplicate_friendships(load_table(spark, sf_dir, "knows_edges"))


KNOWS_SIMPLE_GRAPH_SQL = """
SELECT least(src, dst) AS person_a, greatest(src, dst) AS person_b, min(created_at) AS first_at,
    max(created_at) AS last_at, count(*) AS copies, count(DISTINCT src) = 2 AS both_ways
FROM knows_edges WHERE src <> dst GROUP BY ALL"""


def adjacency_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write sorted adjacency lists for the plain relations in segments of up to 1,000 neighbours.

    The full list of a high-degree vertex would exceed the value size limit of a key-value store.
    """
    edges = load_table(spark, sf_dir, "plain_edges")
    return adjacency.write_adjacency_segments(edges, scratch_folder(spark, "adjacency"))


ADJACENCY_SEGMENTS_SQL = """
WITH ends AS (
    SELECT relation, unnest(['out', 'in']) AS direction, unnest([src, dst]) AS vertex_id,
        unnest([dst, src]) AS neighbour
    FROM plain_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT relation, direction, vertex_id, segment_no, list(neighbour ORDER BY neighbour) AS neighbours
FROM (
    SELECT *, (row_number() OVER (PARTITION BY relation, direction, vertex_id ORDER BY neighbour)
        - 1) // 1000 AS segment_no
    FROM ends)
GROUP BY ALL"""


def compressed_row_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write likes and memberships as compressed sparse rows (CSR) and return each source's offset.

    In-memory graph engines can load this layout directly.
    """
    edges = load_table(spark, sf_dir, "dated_edges")
    return compressed_rows.write_compressed_rows(
        edges, scratch_folder(spark, "compressed-rows")
    )


COMPRESSED_ROW_OFFSETS_SQL = """
SELECT relation, src, min(place) - 1 AS first_edge, count(*) AS degree FROM (
    SELECT *, row_number() OVER (PARTITION BY relation ORDER BY src) AS place
    FROM dated_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
GROUP BY ALL"""


def dense_vertex_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the endpoints of all stored edges to a single contiguous ID range.

    Graph engines use IDs as array indices and need them to be unique across labels.
    """
    edges = load_edges(small_task_session(spark), sf_dir)
    remapped_edges = dense_ids.write_dense_graph(edges, scratch_folder(spark, "dense"))
    return bind_to_session(remapped_edges, spark)


DENSE_VERTEX_IDS_SQL = f"""{WITH_GRAPH},
edges AS (
    SELECT DISTINCT relation, src_label, src, dst_label, dst
    FROM stored JOIN relations USING (relation)),
numbers AS (
    SELECT *, row_number() OVER (ORDER BY label, id) - 1 AS number
    FROM (SELECT src_label AS label, src AS id FROM edges UNION SELECT dst_label, dst FROM edges))
SELECT relation, src, dst, s.number AS src_no, d.number AS dst_no FROM edges
JOIN numbers AS s ON s.label = src_label AND s.id = src
JOIN numbers AS d ON d.label = dst_label AND d.id = dst"""


def message_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one wide row per post or comment, with its creator, place, forum, parent and tags.

    Relational stores model single-valued relations as columns rather than separate tables.
    """
    edges = load_table(spark, sf_dir, "plain_edges")
    return records.write_message_table(edges, scratch_folder(spark, "messages"))


MESSAGE_TABLE_SQL = f"""{WITH_GRAPH}
SELECT kind, message_id, creator_id,
    (SELECT min(dst) FROM plain WHERE relation = kind || '_isLocatedIn_place' AND src = message_id)
        AS place_id,
    (SELECT min(src) FROM plain WHERE relation = 'forum_containerOf_' || kind AND dst = message_id)
        AS forum_id,
    (SELECT min(dst) FROM plain WHERE relation = kind || '_replyOf_post' AND src = message_id)
        AS parent_post_id,
    (SELECT min(dst) FROM plain WHERE relation = kind || '_replyOf_comment' AND src = message_id)
        AS parent_comment_id,
    (SELECT coalesce(list(dst ORDER BY dst), []) FROM plain
        WHERE relation = kind || '_hasTag_tag' AND src = message_id) AS tag_ids
FROM (SELECT kind, message_id, min(person_id) AS creator_id FROM creators GROUP BY ALL)"""


def person_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one nested record per person with home, interests, organisations, forums and friends.

    A document store can then serve a profile page with one read.
    """
    table_names = [
        "persons",
        "plain_edges",
        "catalog_edges",
        "year_edges",
        "dated_edges",
        "knows_edges",
    ]
    profiles = records.build_person_profiles(*load_tables(spark, sf_dir, *table_names))
    return write_table(profiles, scratch_folder(spark, "profiles"))


PERSON_PROFILES_SQL = f"""{WITH_GRAPH},
related AS (
    SELECT person_id, relation, list(DISTINCT other ORDER BY other) AS ids FROM (
        SELECT src AS person_id, relation, dst AS other FROM stored WHERE relation LIKE 'person%'
        UNION ALL SELECT dst, 'forum', src FROM dated WHERE relation = 'forum_hasMember_person'
        UNION ALL SELECT person_id, 'friend', friend_id FROM arcs)
    GROUP BY ALL)
SELECT person_id, town_id, country_id,
    coalesce(first(ids) FILTER (relation = 'person_hasInterest_tag'), []) AS interest_ids,
    coalesce(first(ids) FILTER (relation = 'person_studyAt_organisation'), []) AS school_ids,
    coalesce(first(ids) FILTER (relation = 'person_workAt_organisation'), []) AS employer_ids,
    coalesce(first(ids) FILTER (relation = 'forum'), []) AS forum_ids,
    coalesce(first(ids) FILTER (relation = 'friend'), []) AS friend_ids
FROM persons LEFT JOIN homes USING (person_id) LEFT JOIN related USING (person_id)
GROUP BY person_id, town_id, country_id"""


def snapshot_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split dated edges into a snapshot and a sequenced change log starting at ``SNAPSHOT_CUTOFF``.

    The snapshot is loaded in bulk, and the log is replayed as a stream of updates.
    """
    edges = load_edges(spark, sf_dir, ["dated_edges", "knows_edges"])
    return subsets.split_snapshot(
        edges, SNAPSHOT_CUTOFF, scratch_folder(spark, "snapshot")
    )


SNAPSHOT_SPLIT_SQL = f"""{WITH_GRAPH},
edges AS (
    SELECT relation, src, dst, min(created_at) AS created_at FROM (
        SELECT relation, src, dst, created_at FROM dated
        UNION ALL
        SELECT relation, least(src, dst), greatest(src, dst), created_at
        FROM stored WHERE stored_in = 'knows_edges')
    GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY created_at, relation, src, dst) AS replay_no
FROM edges WHERE created_at >= TIMESTAMP '{SNAPSHOT_CUTOFF}'
UNION ALL
SELECT *, NULL FROM edges WHERE created_at < TIMESTAMP '{SNAPSHOT_CUTOFF}' OR created_at IS NULL"""


def sample_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random 10% sample of persons, each with their friends within the sample.

    This provides a small dataset with no dangling friendships for test loads.
    """
    tables = load_tables(spark, sf_dir, "persons", "knows_edges")
    return subsets.sample_subgraph(*tables, scratch_folder(spark, "sample"))
