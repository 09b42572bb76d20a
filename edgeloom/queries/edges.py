"""Queries that read, reshape, clean, merge and write edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.catalog import RELATIONS
from edgeloom.operators import edges as reshape
from edgeloom.plans import clean, export, load, prune, upsert
from edgeloom.plans.archive import unpack_delivery
from edgeloom.plans.table_index import write_columnar_index
from edgeloom.queries.sql_views import TIME_FORMAT, WITH_DELIVERY, WITH_GRAPH
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.sinks.quarantine import Quarantine
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources import edges as shards
from edgeloom.sources.indexes import read_columnar_index, read_index_lines
from edgeloom.sources.tables import load_edges, load_table, load_tables
from edgeloom.sources.text import read_lines


def scan_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all delivered edges as string columns, quarantining lines with the wrong field count.

    IDs are preserved verbatim, so none are merged or lost before they can be inspected.
    """
    source_dir = unpack_delivery(spark, sf_dir, ["edge_lines"])
    quarantine = Quarantine(scratch_folder(spark, "quarantine"))
    return shards.scan_edges(spark, source_dir, on_malformed=quarantine)


SCAN_EDGES_SQL = f"""{WITH_DELIVERY}
SELECT relation, src, nullif(dst, '') AS dst, nullif(prop, '') AS prop FROM delivered_edges"""


def scan_edges_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load delivered edges into a typed table, excluding lines that do not match the schema.

    Converting to Parquet once saves downstream jobs from parsing the text again.
    """
    source_dir = unpack_delivery(spark, sf_dir, ["edge_lines"])
    return load.load_typed_edges(
        spark, source_dir, scratch_folder(spark, "typed-edges")
    )


SCAN_EDGES_TYPED_SQL = f"{WITH_DELIVERY} SELECT * FROM typed_edges"


def drop_header_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep archived edge lines that start with a digit, dropping headers, blanks and comments.

    Filtering by content rather than position preserves the first edge of a shard with no header.
    """
    return reshape.drop_header_rows(load_table(spark, sf_dir, "edge_lines"))


DROP_HEADER_ROWS_SQL = "SELECT * FROM edge_lines WHERE regexp_matches(line, '^[0-9]')"


def reverse_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Swap the source and destination of stored likes and memberships, preserving timestamps.

    This is the first step in building an in-edge index from a typed table.
    """
    return reshape.reverse_edges(load_table(spark, sf_dir, "dated_edges"))


REVERSE_EDGES_SQL = "SELECT * REPLACE (dst AS src, src AS dst) FROM dated_edges"


def symmetrize_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored friendship row in both directions.

    This is the first step in building an undirected index. It doubles duplicates and self-loops too.
    """
    return reshape.symmetrize_edges(load_table(spark, sf_dir, "knows_edges"))


SYMMETRIZE_EDGES_SQL = """
SELECT * FROM knows_edges UNION ALL SELECT * REPLACE (dst AS src, src AS dst) FROM knows_edges"""


def cluster_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write stored likes and memberships to Parquet, clustered by source in lexicographic order.

    In the rows read back, ``run_no`` numbers each relation's contiguous runs of the same source.
    """
    edges = reshape.drop_null_ends(load_table(spark, sf_dir, "dated_edges"))
    output_dir = scratch_folder(spark, "clustered-edges")
    write_columnar_index(edges, output_dir, "src", order="text")
    return read_columnar_index(output_dir, edges.schema, "src")


CLUSTER_EDGES_SQL = """
SELECT *, dense_rank() OVER (PARTITION BY relation ORDER BY src::VARCHAR) AS run_no
FROM dated_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""


def write_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export stored edges as text shards and return the written lines, excluding headers.

    The export makes the stored graph available to index jobs and text loaders.
    """
    output_dir = export.export_edges(
        load_edges(spark, sf_dir), scratch_folder(spark, "edge-export")
    )
    return read_index_lines(
        spark, [output_dir / relation.name for relation in RELATIONS]
    )


WRITE_EDGES_SQL = f"""{WITH_GRAPH}
SELECT relation,
    concat(src, '|', dst, if(width > 2, '|', ''), strftime(created_at, {TIME_FORMAT}), edge_year)
        AS line
FROM stored JOIN relations USING (relation, stored_in) WHERE src >= 0 AND dst >= 0"""


def clean_edge_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite delivered edges without malformed lines, unknown endpoints or duplicate pairs.

    A strict loader would otherwise fail on the first invalid line.
    """
    tables = load_tables(spark, sf_dir, "edge_lines", "vertex_lines")
    output_dir = clean.clean_edge_shards(*tables, scratch_folder(spark, "clean-edges"))
    return shards.edge_lines(read_lines(spark, output_dir)).select("relation", "line")


CLEAN_EDGE_SHARDS_SQL = f"""{WITH_DELIVERY},
known AS (SELECT vertex_label || '|' || vertex_id AS vertex FROM vertices)
SELECT relation, line FROM delivered_edges
WHERE dst <> ''
    AND (src_label NOT IN ('Person', 'Forum', 'Post', 'Comment')
        OR lower(src_label) || '|' || src IN (SELECT vertex FROM known))
    AND (dst_label NOT IN ('Person', 'Forum', 'Post', 'Comment')
        OR lower(dst_label) || '|' || dst IN (SELECT vertex FROM known))
QUALIFY row_number() OVER (PARTITION BY relation, src, dst ORDER BY file_name, line_no) = 1"""


def prune_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each stored edge as kept or removed by a cascading delete from missing vertices.

    Retained edges have no dangling endpoints, as required by stores with foreign key constraints.
    """
    edges = load_edges(spark, sf_dir)
    persons = load_table(spark, sf_dir, "persons")
    pruned = prune.prune_orphans(edges, persons, scratch_folder(spark, "pruned-edges"))
    return pruned.select("relation", "src", "dst", "fate")


PRUNE_ORPHANS_SQL = f"""{WITH_GRAPH},
by_persons AS (SELECT * FROM stored WHERE dst IN (SELECT person_id FROM persons)),
forums AS (SELECT src AS id FROM by_persons WHERE relation = 'forum_hasModerator_person'),
posts AS (
    SELECT src AS id FROM by_persons WHERE relation = 'post_hasCreator_person' AND src IN (
        SELECT dst FROM stored JOIN forums ON id = src WHERE relation = 'forum_containerOf_post')),
parents AS (
    SELECT src AS id, dst AS parent, relation = 'comment_replyOf_post' AS is_post
    FROM stored WHERE relation IN ('comment_replyOf_post', 'comment_replyOf_comment')
        AND src IN (SELECT src FROM by_persons WHERE relation = 'comment_hasCreator_person')),
replies AS (
    SELECT id FROM parents WHERE is_post AND parent IN (SELECT id FROM posts)
    UNION SELECT parents.id FROM parents JOIN replies ON parent = replies.id AND NOT is_post),
sound AS (SELECT DISTINCT * FROM (
    SELECT 'Person' AS label, person_id AS id FROM persons UNION ALL SELECT 'Forum', id FROM forums
    UNION ALL SELECT 'Post', id FROM posts UNION ALL SELECT 'Comment', id FROM replies))
SELECT relation, src, dst, CASE
    WHEN src IS NULL OR src_label IN ('Person', 'Forum', 'Post', 'Comment') AND s.id IS NULL
        OR dst IS NULL OR dst_label IN ('Person', 'Forum', 'Post', 'Comment') AND d.id IS NULL
    THEN 'removed' ELSE 'kept' END AS fate
FROM stored_rows LEFT JOIN relations USING (relation)
LEFT JOIN sound AS s ON s.label = src_label AND s.id = src
LEFT JOIN sound AS d ON d.label = dst_label AND d.id = dst"""


def upsert_dated_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert delivered likes and memberships into the stored ones and return the result.

    Each pair keeps one row with its earliest timestamp, so re-sending an edge is idempotent.
    """
    table = VersionedTable(spark, scratch_folder(spark, "dated-edges"))
    upsert.init_dated_edges(table, load_table(spark, sf_dir, "dated_edges"))
    upsert.upsert_dated_edges(table, load_table(spark, sf_dir, "edge_lines"))
    return table.read()


UPSERT_DATED_EDGES_SQL = f"""{WITH_DELIVERY},
earlier AS (
    SELECT relation, src, dst, min(created_at) AS stored_at, true AS was_stored
    FROM dated_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL),
arriving AS (
    SELECT relation, src, dst, min(created_at) AS sent_at
    FROM typed_edges JOIN relations USING (relation) WHERE stored_in = 'dated_edges' GROUP BY ALL)
SELECT relation, src, dst, least(stored_at, sent_at) AS created_at,
    CASE WHEN was_stored IS NULL THEN 'inserted'
        WHEN least(stored_at, sent_at) IS DISTINCT FROM stored_at THEN 'updated'
        ELSE 'kept' END AS outcome
FROM earlier FULL JOIN arriving USING (relation, src, dst)"""
