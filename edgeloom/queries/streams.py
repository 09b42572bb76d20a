"""Queries that replay a whole table through a streaming job and return its final state.

The data arrives in batches. The job stops after each batch and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.catalog import EDGE_SHARDS
from edgeloom.queries.sql_views import WITH_DELIVERY, WITH_GRAPH
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.runtime.session import compute_task_count
from edgeloom.sources.indexes import index_runs
from edgeloom.sources.tables import load_table
from edgeloom.streaming.arrivals import replay_lines, replay_loads, replay_shards
from edgeloom.streaming.job import StreamJob
from edgeloom.streaming.loads import DailyLikes, DistinctEdges, FriendCounts
from edgeloom.streaming.sessions import LikeSessions
from edgeloom.streaming.shards import EdgeIngest, PersonMergeStream, ReverseIndexStream

INSTALMENTS = 3


def _replay_loads(
    spark: SparkSession, sf_dir: str, table: str, job_type: type[StreamJob]
) -> DataFrame:
    edges = load_table(spark, sf_dir, table)
    work_dir = scratch_folder(spark, "stream")
    job = job_type(
        spark,
        work_dir / "job",
        state_partitions=compute_task_count(spark, edges.count()),
    )
    for stream in replay_loads(edges, work_dir / table, INSTALMENTS):
        job.run(stream)
    return job.read()


def stream_edge_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered shards from a watched directory and return the edge table.

    Each edge is ingested exactly once and can be queried before the delivery is complete.
    """
    lines = load_table(spark, sf_dir, "edge_lines")
    work_dir = scratch_folder(spark, "stream")
    job = EdgeIngest(spark, work_dir / "job")
    for stream in replay_shards(lines, work_dir / "shards", EDGE_SHARDS, INSTALMENTS):
        job.run(stream)
    return job.read()


STREAM_EDGE_INGEST_SQL = f"""{WITH_DELIVERY}
SELECT file_name, relation, src, nullif(dst, '') AS dst, nullif(prop, '') AS prop
FROM delivered_edges"""


def stream_reverse_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the reverse index after the last shard arrives and return its per-key runs.

    Edges are reversed incrementally, so only the sort remains at the end of a delivery.
    """
    lines = load_table(spark, sf_dir, "edge_lines")
    work_dir = scratch_folder(spark, "stream")
    job = ReverseIndexStream(spark, work_dir / "job")
    for stream in replay_lines(lines, work_dir / "edge_lines", INSTALMENTS):
        job.run(stream)
    runs = index_runs(spark, job.publish()).withColumnRenamed("key", "vertex_id")
    return runs.select("relation", "vertex_id", "run_no", "edges")


STREAM_REVERSE_INDEX_SQL = f"""{WITH_DELIVERY}
SELECT relation, key AS vertex_id, row_number() OVER (PARTITION BY relation ORDER BY key) AS run_no,
    count(*) AS edges
FROM reverse_lines GROUP BY relation, key"""


def stream_person_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge person, email and language shards arriving in any order and return the person lines.

    A person can be queried once their line is ingested; their lists are eventually consistent.
    """
    work_dir = scratch_folder(spark, "stream")
    job = PersonMergeStream(spark, work_dir / "job")
    replays = [
        replay_lines(load_table(spark, sf_dir, table), work_dir / table, INSTALMENTS)
        for table in ("vertex_lines", "property_lines")
    ]
    for vertex_stream, property_stream in zip(*replays, strict=True):
        job.run(vertex_stream.unionByName(property_stream))
    return job.read()


STREAM_PERSON_MERGE_SQL = (
    f"{WITH_DELIVERY} SELECT * FROM merged_lines WHERE line_no > 1"
)


def stream_distinct_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate likes and memberships, keeping the first record to arrive for each edge.

    Downstream stores then do not need their own duplicate checks.
    """
    return _replay_loads(spark, sf_dir, "dated_edges", DistinctEdges)


STREAM_DISTINCT_EDGES_SQL = """
SELECT * FROM dated_edges WHERE src IS NOT NULL AND dst IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY relation, src, dst ORDER BY loaded_at, created_at NULLS LAST) = 1"""


def stream_friend_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's distinct friend count after replaying all friendships.

    Counts are updated incrementally, which avoids a full scan of friendships on each load.
    """
    return _replay_loads(spark, sf_dir, "knows_edges", FriendCounts)


STREAM_FRIEND_COUNTS_SQL = """
SELECT person_id, count(DISTINCT friend_id) AS friends, min(created_at) AS first_at,
    max(created_at) AS last_at
FROM (
    SELECT unnest([src, dst]) AS person_id, unnest([dst, src]) AS friend_id, created_at
    FROM knows_edges WHERE src <> dst)
GROUP BY ALL"""


def stream_daily_likes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return on-time and late like counts per message and day after replaying all loads.

    Late-arriving likes are counted separately so that a day's count is final after a week.
    """
    return _replay_loads(spark, sf_dir, "dated_edges", DailyLikes)


STREAM_DAILY_LIKES_SQL = f"""{WITH_GRAPH}
SELECT relation, dst AS message_id, created_at::DATE AS like_date,
    count(*) FILTER (loaded_at <= created_at + INTERVAL 168 HOUR) AS likes,
    count(*) FILTER (loaded_at > created_at + INTERVAL 168 HOUR) AS late_likes
FROM dated
WHERE relation IN ('person_likes_post', 'person_likes_comment') AND created_at IS NOT NULL
GROUP BY ALL"""


def stream_like_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each person's likes across all loads, including late-arriving likes.

    A late like can merge two sessions, so sessions remain updatable and are never finalized.
    """
    return _replay_loads(spark, sf_dir, "dated_edges", LikeSessions)


STREAM_LIKE_SESSIONS_SQL = f"""{WITH_GRAPH},
gaps AS (
    SELECT *, created_at >= lag(created_at) OVER (PARTITION BY liker_id ORDER BY created_at)
        + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM likes WHERE created_at IS NOT NULL))
SELECT liker_id AS person_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS likes
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY liker_id ORDER BY created_at) AS session_no
    FROM gaps)
GROUP BY liker_id, session_no"""
