"""Queries that build edge indexes from the archived delivery and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.catalog import (
    DATED_RELATIONS,
    DIRECTED_RELATIONS,
    KNOWS,
    Relations,
    resolve_relations,
)
from edgeloom.operators.edges import drop_null_ends, reverse_edges
from edgeloom.operators.index_lines import IndexKind
from edgeloom.plans import index, prepare
from edgeloom.plans.archive import unpack_delivery
from edgeloom.plans.incremental_index import IncrementalIndex
from edgeloom.plans.table_index import write_columnar_index
from edgeloom.queries.sql_views import WITH_DELIVERY
from edgeloom.runtime.files import Location
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.sinks.ordered import Layout
from edgeloom.sources.indexes import (
    describe_index,
    index_runs,
    read_columnar_index,
    read_index,
)
from edgeloom.sources.tables import load_table


def _unpack_edge_shards(
    spark: SparkSession, sf_dir: str, relations: Relations
) -> Location:
    shard_sets = [relation.shards for relation in resolve_relations(relations)]
    return unpack_delivery(spark, sf_dir, ["edge_lines"], shard_sets)


def _build_index(
    spark: SparkSession,
    sf_dir: str,
    kind: IndexKind,
    relations: Relations | None = None,
    layout: Layout = Layout.WHOLE_KEYS,
) -> list[Location]:
    source_dir = _unpack_edge_shards(spark, sf_dir, kind.relations(relations))
    output_dir = scratch_folder(spark, f"{kind.value}-index")
    return index.index_dataset(
        spark, source_dir, output_dir, kind, relations, layout=layout
    ).folders


def forward_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the out-edge index of both likes relations and return its lines with run numbers.

    Likes are delivered grouped by message, but loaders need them grouped by person.
    """
    return read_index(spark, _build_index(spark, sf_dir, IndexKind.FORWARD))


FORWARD_INDEX_SQL = f"""{WITH_DELIVERY}
SELECT relation, dense_rank() OVER (PARTITION BY relation ORDER BY key) AS run_no, line
FROM forward_lines WHERE relation IN ('person_likes_comment', 'person_likes_post')"""


def reverse_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the in-edge index of all directed relations and return its lines with run numbers.

    Loaders can then write each vertex's incoming edges in one batch, without sorting.
    """
    return read_index(spark, _build_index(spark, sf_dir, IndexKind.REVERSE))


REVERSE_INDEX_SQL = f"""{WITH_DELIVERY}
SELECT relation, dense_rank() OVER (PARTITION BY relation ORDER BY key) AS run_no, line
FROM reverse_lines"""


def dual_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the bidirectional friendship index and return its lines with run numbers.

    Each friendship is listed once but belongs in the adjacency lists of both persons.
    """
    return read_index(spark, _build_index(spark, sf_dir, IndexKind.DUAL)).select(
        "run_no", "line"
    )


DUAL_INDEX_SQL = f"""{WITH_DELIVERY}
SELECT dense_rank() OVER (ORDER BY key) AS run_no, line FROM dual_lines"""


def index_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a forward index of all directed relations and compute a manifest from its files.

    Use the statistics to validate the build and size the loader's buffers.
    """
    return describe_index(
        spark, _build_index(spark, sf_dir, IndexKind.FORWARD, DIRECTED_RELATIONS)
    )


INDEX_DATASET_SQL = f"""{WITH_DELIVERY}
SELECT relation, header, coalesce(sum(lines), 0)::BIGINT AS edges, count(key) AS runs,
    coalesce(max(lines), 0) AS longest_run, min(key) AS first_key, max(key) AS last_key,
    coalesce(sum(bytes), 0)::BIGINT AS edge_bytes
FROM relations LEFT JOIN (
    SELECT relation, key, count(*) AS lines, sum(strlen(line) + 1) AS bytes
    FROM forward_lines GROUP BY ALL) USING (relation)
WHERE relation <> 'person_knows_person' GROUP BY ALL"""


def dual_index_single_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a single-file friendship index and return each person's first line and byte offset.

    Readers can use these offsets to seek directly to a person's neighbours.
    """
    kind = IndexKind.DUAL
    index_dirs = _build_index(spark, sf_dir, kind, layout=Layout.SINGLE_FILE)
    header_bytes = len(f"{kind.headers(kind.relations())[KNOWS]}\n".encode())
    return index_runs(spark, index_dirs).select(
        col("key").alias("vertex_id"),
        (col("edges_before") + 2).alias("first_line"),
        (col("bytes_before") + header_bytes).alias("byte_offset"),
        "edges",
    )


DUAL_INDEX_SINGLE_FILE_SQL = f"""{WITH_DELIVERY}
SELECT key AS vertex_id, (sum(edges) OVER (ORDER BY key) - edges + 2)::BIGINT AS first_line,
    (sum(bytes) OVER (ORDER BY key) - bytes + strlen(header) + 1)::BIGINT AS byte_offset, edges
FROM (
    SELECT relation, key, count(*) AS edges, sum(strlen(line) + 1) AS bytes
    FROM dual_lines GROUP BY ALL) JOIN relations USING (relation)"""


def index_late_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the reverse index of likes and memberships, then merge in the ``_late_`` shards.

    This simulates late-arriving data when the original source files are no longer available.
    """
    source_dir = _unpack_edge_shards(spark, sf_dir, DATED_RELATIONS)
    late_dir = scratch_folder(spark, "late-shards")
    for file_name in source_dir.names():
        if "_late_" in file_name:
            (source_dir / file_name).move_to(late_dir.make_folder() / file_name)
    index_dir = scratch_folder(spark, "incremental-index")
    incremental_index = IncrementalIndex(
        spark, index_dir, IndexKind.REVERSE, DATED_RELATIONS
    )
    incremental_index.update(source_dir)
    incremental_index.update(late_dir)
    return read_index(spark, incremental_index.folders().values())


INDEX_LATE_SHARDS_SQL = f"""{REVERSE_INDEX_SQL}
WHERE relation IN ('forum_hasMember_person', 'person_likes_comment', 'person_likes_post')"""


def prepare_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and verify all three indexes and the merged person shards, and return the manifest.

    This is the only job required between receiving a delivery and loading it.
    """
    source_dir = unpack_delivery(spark, sf_dir)
    return prepare.prepare_dataset(spark, source_dir, scratch_folder(spark, "dataset"))


PREPARE_DATASET_SQL = f"""{WITH_DELIVERY},
outputs AS (
    SELECT if(relation = 'person_knows_person', 'dual', 'reverse') AS kind, relation FROM relations
    UNION ALL SELECT 'forward', relation FROM relations WHERE relation LIKE 'person_likes%'
    UNION ALL SELECT 'merged', 'person'),
written AS (
    SELECT 'forward' AS kind, relation, key FROM forward_lines
    UNION ALL SELECT 'reverse', relation, key FROM reverse_lines
    UNION ALL SELECT 'dual', relation, key FROM dual_lines
    UNION ALL SELECT 'merged', vertex_label, vertex_id FROM vertices)
SELECT kind, relation AS output_name, count(key) AS data_lines,
    count(DISTINCT key) AS distinct_keys
FROM outputs LEFT JOIN written USING (kind, relation) GROUP BY ALL"""


def cluster_edges_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plain edges as a numerically sorted Parquet in-edge index, with run numbers.

    Columnar readers can use file and row group statistics for data skipping on vertex lookups.
    """
    edges = drop_null_ends(load_table(spark, sf_dir, "plain_edges"))
    in_edges = reverse_edges(edges).withColumnsRenamed(
        {"src": "vertex_id", "dst": "neighbour_id"}
    )
    index_dir = write_columnar_index(
        in_edges, scratch_folder(spark, "columnar-index"), "vertex_id"
    )
    indexed_edges = read_columnar_index(index_dir, in_edges.schema, "vertex_id")
    return indexed_edges.select("relation", "run_no", "vertex_id", "neighbour_id")


CLUSTER_EDGES_NUMERIC_SQL = """
SELECT relation, dense_rank() OVER (PARTITION BY relation ORDER BY dst) AS run_no,
    dst AS vertex_id, src AS neighbour_id
FROM plain_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""
