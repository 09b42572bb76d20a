"""Queries that measure or estimate the size and skew of the relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.analytics import estimates, statistics
from edgeloom.queries.sql_views import WITH_DELIVERY, WITH_GRAPH
from edgeloom.runtime.scratch import scratch_folder, store
from edgeloom.runtime.session import (
    bind_to_session,
    bind_to_small_task_session,
    small_task_session,
)
from edgeloom.sinks.tables import write_table
from edgeloom.sources.edges import parse_well_formed_edges
from edgeloom.sources.tables import load_edges, load_table


def relation_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row counts, distinct endpoint counts and maximum degrees per stored relation.

    Used to size a load and choose which indexes to build.
    """
    stats = statistics.relation_statistics(
        load_edges(small_task_session(spark), sf_dir)
    )
    return bind_to_session(store(stats), spark)


RELATION_STATISTICS_SQL = f"""{WITH_GRAPH}
SELECT relation, total_rows, null_rows, count(src) AS pairs, count(DISTINCT src) AS sources,
    count(DISTINCT dst) AS targets, coalesce(max(out_degree), 0) AS max_out_degree,
    coalesce(max(in_degree), 0) AS max_in_degree
FROM (
    SELECT relation, count(*) AS total_rows,
        count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows
    FROM stored_rows GROUP BY ALL)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY relation, src) AS out_degree,
        count(*) OVER (PARTITION BY relation, dst) AS in_degree
    FROM (SELECT DISTINCT relation, src, dst FROM stored)) USING (relation)
GROUP BY ALL"""


def degree_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count vertices by relation, direction and degree for plain, dated and knows edges.

    A vertex's degree is its run length in an index, so the histogram predicts index skew.
    """
    tables = ["plain_edges", "dated_edges", "knows_edges"]
    histogram = statistics.degree_histogram(
        load_edges(small_task_session(spark), sf_dir, tables)
    )
    return bind_to_session(store(histogram), spark)


_WITH_VERTEX_DEGREES = f"""{WITH_GRAPH},
vertex_degrees AS (
    SELECT relation, if(stored_in = 'knows_edges', 'both', side) AS direction, id,
        count(*) AS degree
    FROM (
        SELECT relation, stored_in, unnest(['out', 'in']) AS side, unnest([src, dst]) AS id
        FROM stored WHERE stored_in IN ('plain_edges', 'dated_edges', 'knows_edges'))
    GROUP BY ALL)"""

DEGREE_HISTOGRAM_SQL = f"""{_WITH_VERTEX_DEGREES}
SELECT *, (sum(vertices) OVER (PARTITION BY relation, direction ORDER BY degree DESC))::BIGINT
    AS vertices_at_least
FROM (SELECT relation, direction, degree, count(*) AS vertices FROM vertex_degrees GROUP BY ALL)"""


def approx_degree_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 in-degree and out-degree of each relation.

    Used to choose an adjacency list size that fits most vertices.
    """
    edges = load_edges(
        small_task_session(spark), sf_dir, ["plain_edges", "dated_edges"]
    )
    quantiles = statistics.degree_quantiles(edges)
    return bind_to_session(store(quantiles), spark)


APPROX_DEGREE_QUANTILES_SQL = f"""{_WITH_VERTEX_DEGREES}
SELECT relation, direction, pct, ascending[(len(ascending) * pct + 99) // 100] AS degree,
    len(ascending) AS vertices
FROM (
    SELECT *, unnest([50, 90, 99]) AS pct FROM (
        SELECT relation, direction, list(degree ORDER BY degree) AS ascending
        FROM vertex_degrees WHERE direction <> 'both' GROUP BY ALL))"""


def top_degree_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 highest-degree sources and targets of each delivered relation.

    These hot keys determine the skew in index file sizes.
    """
    lines = bind_to_small_task_session(
        load_table(small_task_session(spark), sf_dir, "edge_lines")
    )
    top_vertices = statistics.top_degree_vertices(parse_well_formed_edges(lines))
    return bind_to_session(top_vertices, spark)


TOP_DEGREE_VERTICES_SQL = f"""{WITH_DELIVERY}
SELECT relation, side,
    (row_number() OVER (PARTITION BY relation, side ORDER BY edges DESC, vertex_id))::INT
        AS rank_no,
    vertex_id, edges, edges / sum(edges) OVER (PARTITION BY relation, side) AS edge_share
FROM (SELECT relation, side, vertex_id, count(*) AS edges FROM delivered_ends GROUP BY ALL)
QUALIFY rank_no <= 20"""


def approx_index_split_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate keys that split each delivered relation's reverse index into 16 balanced files.

    A range-partitioned store can be pre-split at these keys before any data is sorted.
    """
    return estimates.estimate_index_split_points(
        load_table(spark, sf_dir, "edge_lines")
    )


def approx_distinct_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct source and target counts for each delivered relation.

    Sketches are persisted per shard, so adding a shard only requires computing its own sketch.
    """
    sketches = estimates.build_shard_sketches(load_table(spark, sf_dir, "edge_lines"))
    return estimates.estimate_distinct_endpoints(
        write_table(sketches, scratch_folder(spark, "summaries"))
    )


def approx_heavy_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the targets that account for at least 1% of a plain relation's edges.

    These are the hot keys of its reverse index, found in one pass using approximate counts.
    """
    return estimates.find_heavy_hitter_targets(load_table(spark, sf_dir, "plain_edges"))
