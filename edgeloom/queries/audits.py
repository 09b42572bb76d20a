"""Queries that audit the archived delivery and the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.audits import changes, columns, files, identities, stored
from edgeloom.catalog import VERTEX_SHARDS
from edgeloom.plans import audit
from edgeloom.plans.archive import unpack_delivery
from edgeloom.queries.sql_views import WITH_DELIVERY, WITH_GRAPH
from edgeloom.runtime.scratch import scratch_folder, store
from edgeloom.runtime.session import bind_to_session, small_task_session
from edgeloom.sources.tables import load_edges, load_table, load_tables
from edgeloom.sources.text import read_numbered_lines


def edge_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each delivered edge file's header state and edge, malformed and skipped line counts.

    Run this before a build to see which lines and files the jobs will skip.
    """
    return files.audit_edge_files(load_table(spark, sf_dir, "edge_lines"))


EDGE_FILE_AUDIT_SQL = f"""{WITH_DELIVERY},
findings AS (
    SELECT file_name, relation,
        arg_min(CASE WHEN line = header THEN 'ok' WHEN is_data THEN 'missing' ELSE 'other' END,
            line_no) AS header_state,
        count(*) FILTER (is_data AND fields = width) AS edges,
        count(*) FILTER (is_data AND fields <> width) AS malformed,
        count(*) FILTER (NOT is_data) AS skipped
    FROM (
        SELECT *, regexp_matches(line, '^[0-9]') AS is_data, len(string_split(line, '|')) AS fields
        FROM edge_lines) JOIN edge_files USING (file_name)
    GROUP BY ALL)
SELECT file_name, relation, header_state, total_lines, edges, malformed, skipped
FROM (SELECT file_name, count(*) AS total_lines FROM edge_lines GROUP BY ALL)
LEFT JOIN findings USING (file_name)"""


def source_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which delivered relations are already clustered by source vertex.

    These relations can be loaded directly, without building a forward index.
    """
    report = files.audit_source_order(
        load_table(small_task_session(spark), sf_dir, "edge_lines")
    )
    return bind_to_session(store(report), spark)


SOURCE_ORDER_AUDIT_SQL = f"""{WITH_DELIVERY},
per_source AS (
    SELECT relation, key, count(*) AS lines, count(*) FILTER (opens_run) AS own_runs
    FROM (
        SELECT *, key IS DISTINCT FROM
            lag(key) OVER (PARTITION BY relation ORDER BY file_name, line_no) AS opens_run
        FROM forward_lines)
    GROUP BY ALL)
SELECT relation, sum(lines)::BIGINT AS edges, count(*) AS sources, sum(own_runs)::BIGINT AS runs,
    count(*) FILTER (own_runs > 1) AS split_sources, max(own_runs) > 1 AS needs_index
FROM per_source GROUP BY ALL"""


def merge_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report email and language lines that the person merge would drop, truncate or misparse.

    The merge itself ignores most of these problems silently.
    """
    return files.report_merge_losses(
        *load_tables(spark, sf_dir, "property_lines", "vertex_lines")
    )


MERGE_LOSS_REPORT_SQL = f"""{WITH_DELIVERY}
SELECT * FROM (
    SELECT file_name, line_no, line, CASE
        WHEN line_no = 1 THEN if(regexp_matches(line, '^[0-9]'), 'taken_as_header', NULL)
        WHEN len(kept) < 2 THEN 'malformed'
        WHEN kept[1] NOT IN (SELECT vertex_id FROM vertices WHERE vertex_label = 'person')
            THEN 'no_person'
        WHEN len(kept) > 2 THEN 'surplus_fields'
        WHEN contains(kept[2], ';') THEN 'separator_in_value' END AS reason
    FROM property_shard_lines)
WHERE reason IS NOT NULL"""


def dangling_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs referenced by delivered edges but missing from the delivered vertex shards.

    A loader would reject these edges or create empty vertices for them.
    """
    tables = load_tables(
        small_task_session(spark), sf_dir, "edge_lines", "vertex_lines"
    )
    report = identities.dangling_edges(*tables)
    return bind_to_session(store(report), spark)


DANGLING_EDGES_SQL = f"""{WITH_DELIVERY}
SELECT relation, side, vertex_id, count(*) AS edges FROM delivered_ends AS e
WHERE label IN ('Person', 'Forum', 'Post', 'Comment') AND NOT EXISTS (
    SELECT 1 FROM vertices AS v
    WHERE v.vertex_label = lower(e.label) AND v.vertex_id = e.vertex_id AND v.vertex_id <> '')
GROUP BY ALL"""


def duplicate_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vertex pairs that were delivered more than once in a relation.

    Indexes are not deduplicated, so these would become parallel edges in the graph.
    """
    return identities.duplicate_edges(load_table(spark, sf_dir, "edge_lines"))


DUPLICATE_EDGES_SQL = f"""{WITH_DELIVERY}
SELECT relation, ends[1] AS src, ends[2] AS dst, count(*) AS copies,
    count(DISTINCT file_name) AS files, greatest(count(DISTINCT prop), 1) AS variants
FROM (
    SELECT relation, file_name, prop,
        CASE WHEN relation = 'person_knows_person' THEN list_sort([src, dst]) ELSE [src, dst] END
            AS ends
    FROM delivered_edges)
GROUP BY ALL HAVING count(*) > 1"""


def duplicate_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate IDs in the delivered vertex shards.

    A store that enforces unique IDs would reject the later rows or overwrite the first.
    """
    return identities.duplicate_vertices(load_table(spark, sf_dir, "vertex_lines"))


DUPLICATE_VERTICES_SQL = f"""{WITH_DELIVERY}
SELECT vertex_label, vertex_id, count(*) AS copies, count(DISTINCT line) AS variants,
    min(file_name) AS first_file, first(line_no ORDER BY file_name, line_no) AS first_line_no
FROM vertices WHERE vertex_id <> '' GROUP BY ALL HAVING count(*) > 1"""


def id_spelling_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivered IDs that differ as strings but are numerically equal.

    A text index would treat them as distinct vertices, while a typed load would merge them.
    """
    return identities.id_spelling_conflicts(load_table(spark, sf_dir, "edge_lines"))


ID_SPELLING_CONFLICTS_SQL = f"""{WITH_DELIVERY}
SELECT label AS vertex_label, coalesce(nullif(ltrim(vertex_id, '0'), ''), '0') AS canonical_id,
    list(DISTINCT vertex_id ORDER BY vertex_id) AS spellings, count(*) AS uses
FROM delivered_ends WHERE regexp_full_match(vertex_id, '[0-9]+')
GROUP BY ALL HAVING count(DISTINCT vertex_id) > 1"""


def vertex_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness, types, cardinality and size of each delivered vertex column.

    Use the profile to choose column types and widths in the target store.
    """
    source_dir = unpack_delivery(spark, sf_dir, ["vertex_lines"])
    lines = read_numbered_lines(spark, source_dir, VERTEX_SHARDS, headers=True)
    return columns.profile_vertex_columns(lines)


VERTEX_COLUMN_PROFILE_SQL = f"""{WITH_DELIVERY},
cells AS (SELECT * FROM vertex_fields WHERE line_no > 1),
named AS (
    SELECT vertex_label, name, count(*) AS shards FROM vertex_fields WHERE line_no = 1 GROUP BY ALL)
SELECT vertex_label, name AS column_name, shards,
    (SELECT count(*) FROM cells AS c WHERE c.is_leading AND c.vertex_label = named.vertex_label)
        - count(val) AS absent_rows,
    count(*) FILTER (val = '') AS empty_rows, count(as_id) AS integer_rows,
    count(as_date) AS date_rows, count(as_time) AS time_rows,
    count(val) - empty_rows - integer_rows - date_rows - time_rows AS text_rows,
    count(DISTINCT nullif(val, '')) AS distinct_values, coalesce(max(strlen(val)), 0) AS max_bytes
FROM named LEFT JOIN cells USING (vertex_label, name) GROUP BY named.vertex_label, name, shards"""


def audit_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all audits on the delivery's text files, save the reports and return their row counts.

    A single run provides everything needed to accept or reject a delivery.
    """
    source_dir = unpack_delivery(spark, sf_dir)
    summary = audit.audit_delivery(spark, source_dir, scratch_folder(spark, "audits"))
    return bind_to_session(summary, spark)


AUDIT_DELIVERY_SQL = f"""{WITH_DELIVERY}
SELECT 'edge_file_audit' AS audit, count(DISTINCT file_name) AS report_rows
FROM (FROM edge_lines UNION ALL FROM vertex_lines UNION ALL FROM property_lines)
ANTI JOIN vertex_shard_lines USING (file_name) ANTI JOIN property_shard_lines USING (file_name)
UNION ALL SELECT 'source_order_audit', count(*) FROM ({SOURCE_ORDER_AUDIT_SQL})
UNION ALL SELECT 'merge_loss_report', count(*) FROM ({MERGE_LOSS_REPORT_SQL})
UNION ALL SELECT 'dangling_edges', count(*) FROM ({DANGLING_EDGES_SQL})
UNION ALL SELECT 'duplicate_edges', count(*) FROM ({DUPLICATE_EDGES_SQL})
UNION ALL SELECT 'duplicate_vertices', count(*) FROM ({DUPLICATE_VERTICES_SQL})
UNION ALL SELECT 'id_spelling_conflicts', count(*) FROM ({ID_SPELLING_CONFLICTS_SQL})"""


def delivery_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new, re-sent and changed vertex pairs in each delivered relation.

    This is a dry run of a load and does not modify any data.
    """
    lines = load_table(spark, sf_dir, "edge_lines")
    return changes.summarize_delivery_changes(lines, load_edges(spark, sf_dir))


_EARLIEST_PER_PAIR = """
SELECT relation,
    CASE WHEN relation = 'person_knows_person' THEN list_sort([src, dst]) ELSE [src, dst] END
        AS ends,
    min(created_at) AS first_at, min(edge_year) AS first_year"""

DELIVERY_CHANGES_SQL = f"""
SELECT relation, count(*) - count(held.ends) AS new_pairs,
    count(held.ends) FILTER (sent.first_at IS NOT DISTINCT FROM held.first_at
        AND sent.first_year IS NOT DISTINCT FROM held.first_year) AS resent_pairs,
    count(held.ends) - resent_pairs AS changed_pairs
FROM ({WITH_DELIVERY} {_EARLIEST_PER_PAIR} FROM typed_edges GROUP BY ALL) AS sent
LEFT JOIN ({WITH_GRAPH} {_EARLIEST_PER_PAIR} FROM stored GROUP BY ALL) AS held
USING (relation, ends) GROUP BY relation"""


def cardinality_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored vertices without exactly one creator, place, forum, parent or moderator.

    Layouts that store each of these in a single column would drop a value or contain a null.
    """
    edges = load_table(small_task_session(spark), sf_dir, "plain_edges")
    violations = stored.cardinality_violations(edges)
    return bind_to_session(violations, spark)


CARDINALITY_VIOLATIONS_SQL = f"""{WITH_GRAPH},
ends AS (
    SELECT relation, unnest(['src', 'dst']) AS side, unnest([src_label, dst_label]) AS label,
        unnest([src, dst]) AS vertex_id
    FROM plain JOIN relations USING (relation) WHERE stored_in = 'plain_edges'),
rules(rule_name, label, counted_side, counted) AS (VALUES
    ('post_creator', 'Post', 'src', 'post_hasCreator_person'),
    ('post_place', 'Post', 'src', 'post_isLocatedIn_place'),
    ('post_forum', 'Post', 'dst', 'forum_containerOf_post'),
    ('comment_creator', 'Comment', 'src', 'comment_hasCreator_person'),
    ('comment_place', 'Comment', 'src', 'comment_isLocatedIn_place'),
    ('comment_parent', 'Comment', 'src', 'comment_replyOf_'),
    ('forum_moderator', 'Forum', 'src', 'forum_hasModerator_person'))
SELECT rule_name, vertex_id,
    count(*) FILTER (side = counted_side AND starts_with(relation, counted)) AS neighbours
FROM ends JOIN rules USING (label) GROUP BY ALL HAVING neighbours <> 1"""


def edges_before_signup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored likes, memberships and friendships that predate the person's signup.

    A chronological replay would process these edges before the person exists.
    """
    edges = load_edges(spark, sf_dir, ["dated_edges", "knows_edges"])
    return stored.find_edges_before_signup(edges, load_table(spark, sf_dir, "persons"))


EDGES_BEFORE_SIGNUP_SQL = f"""{WITH_GRAPH}
SELECT relation, person_id, signed_up_at, count(*) AS early_edges, min(created_at) AS earliest_at
FROM (
    SELECT relation, src AS person_id, created_at FROM stored
    WHERE relation IN ('person_likes_post', 'person_likes_comment', 'person_knows_person')
    UNION ALL
    SELECT relation, dst, created_at FROM stored
    WHERE relation = 'forum_hasMember_person' OR relation = 'person_knows_person' AND src <> dst)
JOIN (SELECT person_id, min(created_at) AS signed_up_at FROM persons GROUP BY ALL) USING (person_id)
WHERE created_at < signed_up_at GROUP BY ALL"""


def shared_email_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of stored persons linked by shared email addresses.

    These are the most likely duplicates to review before a load.
    """
    return stored.find_shared_email_groups(load_table(spark, sf_dir, "person_emails"))


SHARED_EMAIL_GROUPS_SQL = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT person_id, lower(trim(email, ' ')) AS address
    FROM person_emails WHERE person_id IS NOT NULL AND address <> ''),
labels(person_id, label) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM holders
    UNION ALL
    SELECT person_id, min(sent.label) FROM (
        SELECT address, min(label) AS label FROM labels JOIN holders USING (person_id) GROUP BY ALL
    ) AS sent JOIN holders USING (address) JOIN recurring.labels AS held USING (person_id)
    WHERE sent.label < held.label GROUP BY person_id)
SELECT person_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labels QUALIFY group_size > 1"""
