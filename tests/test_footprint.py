"""Test the task size, shuffle volume and disk footprint of jobs using Spark task metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from edgeloom.analytics.people import suggest_friends
from edgeloom.graph.cohesion import core_numbers
from edgeloom.graph.reach import approx_hop_reach
from edgeloom.layouts.adjacency import write_adjacency_segments
from edgeloom.layouts.dense_ids import write_dense_graph
from edgeloom.learning.friendships import train_friendship_model
from edgeloom.queries.registry import all_queries
from edgeloom.runtime.files import Location
from edgeloom.runtime.session import ROWS_PER_TASK_SETTING, session_settings
from edgeloom.sinks.ordered import Layout, stage_ordered_text
from edgeloom.sinks.tables import write_table
from edgeloom.sources.tables import SCHEMAS
from tests.support import arrow_table, make_knows_df, fetch_sql_rows, write_tables


class JobMetrics(NamedTuple):
    rows: list
    read_rows: int
    shuffled_rows: int
    largest_shuffle_bytes: int
    most_rows_per_task: float
    most_shuffled_rows_per_task: float


def measure_job(spark: SparkSession, job: Callable[[], DataFrame]) -> JobMetrics:
    """Run ``job`` and return its rows and stage metrics. Rows per task are averaged per stage."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        rows = job().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        n
        for job_id in tracker.getJobIdsForGroup(group_id)
        for n in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    # Exclude count-only stages, which read no columns and write one shuffle record per task.
    data_stages = [s for s in stages if s.shuffleWriteRecords() != s.numTasks() > 0]
    return JobMetrics(
        rows,
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.shuffleWriteBytes() for stage in stages),
        max(
            (s.inputRecords() + s.shuffleReadRecords()) / s.numTasks()
            for s in data_stages
        ),
        max(s.shuffleReadRecords() / s.numTasks() for s in data_stages),
    )


def generate_random_friendships(
    spark: SparkSession, num_persons: int, num_edges: int
) -> DataFrame:
    endpoint_exprs = [
        f"pmod(xxhash64(id, '{column}'), {num_persons}) AS {column}"
        for column in ("src", "dst")
    ]
    return spark.range(num_edges).selectExpr(*endpoint_exprs)


def test_cascading_core_updates_do_not_reshuffle_converged_vertices(spark):
    band_edges = [
        (n, n + step) for n in range(60) for step in (1, 2, 3) if n + step < 60
    ]
    clique_edges = [(a, b) for a in range(100, 250) for b in range(100, a)]
    metrics = measure_job(
        spark, lambda: core_numbers(make_knows_df(spark, band_edges + clique_edges))
    )
    assert {(row.person_id < 100, row.core_number) for row in metrics.rows} == {
        (1, 3),
        (0, 149),
    }
    assert metrics.shuffled_rows < 16 * len(clique_edges)


@pytest.fixture(scope="module")
def many_keys(tmp_path_factory):
    """Create a data directory with one stored edge and one raw line for each of 30,000 posts."""
    post_ids = range(30_000)
    tables = {
        "plain_edges": [("post_hasTag_tag", n, n % 50) for n in post_ids],
        "catalog_edges": [("tag_hasType_tagclass", tag, tag % 3) for tag in range(50)],
        "edge_lines": [
            (f"post_hasTag_tag_{n // 1000}_0.csv", 1 + n % 1000, f"{n}|{n % 50}")
            for n in post_ids
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("keys"), {})
    for name, rows in tables.items():
        table = arrow_table(rows, SCHEMAS[name])
        parquet.write_table(table, data_dir / f"{name}.parquet", row_group_size=1000)
    return str(data_dir)


def test_single_file_layout_uses_distributed_sort(spark, tmp_path):
    lines_df = spark.range(60_000).selectExpr(
        "'r' AS relation", "concat(id, '|1') AS line"
    )

    def write_and_read_back() -> DataFrame:
        staging = Location(spark, tmp_path / "staging")
        (file,) = stage_ordered_text(
            lines_df, staging, {"r": "a|b"}, Layout.SINGLE_FILE
        )["r"]
        return spark.read.text(file.for_reading, wholetext=True)

    with session_settings(spark, {ROWS_PER_TASK_SETTING: 5000}):
        metrics = measure_job(spark, write_and_read_back)
    expected = ["a|b", *(f"{key}|1" for key in sorted(map(str, range(60_000))))]
    assert metrics.rows[0].value.splitlines() == expected
    assert metrics.most_shuffled_rows_per_task < 2 * 5000


def test_dense_sketches_are_compressed_in_shuffle(spark):
    edges_df = generate_random_friendships(spark, 3000, 24_000)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 4000}):
        metrics = measure_job(spark, lambda: approx_hop_reach(edges_df))
    assert len(metrics.rows) == 3000
    assert metrics.largest_shuffle_bytes < 300 * sum(
        row.friends for row in metrics.rows
    )


def test_adjacency_lists_are_shuffled_as_ids_only(spark):
    star_edges_df = make_knows_df(spark, [(-1 - n // 100, n) for n in range(2000)])
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        suggestions_df = suggest_friends(star_edges_df)
        assert len(suggestions_df.collect()) == 20_000
    assert last_shuffle_bytes(suggestions_df) < 12 * 20 * 100 * 100


def test_shuffle_does_not_duplicate_adjacency_list_per_neighbour(spark):
    star_edges_df = spark.range(100_000).selectExpr(
        "xxhash64(-1 - id div 50) src", "xxhash64(id) dst"
    )
    # Use more tasks than an adjacency list has entries, so few neighbours are co-located by chance.
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 80_000}):
        metrics = measure_job(spark, lambda: suggest_friends(star_edges_df, k=1))
    assert len(metrics.rows) == 100_000
    assert metrics.largest_shuffle_bytes < 100_000 * 50


def last_shuffle_bytes(collected_df: DataFrame) -> int:
    """Return the last shuffle's uncompressed size, which determines whether map tasks spill."""
    node = collected_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("dataSize").value()


def test_training_examples_are_shuffled_only_twice(spark, tmp_path):
    edges = [(-1 - n // 201, n) for n in range(402)] + [(0, 401)]
    created_at_expr = (
        "make_timestamp_ntz(if(src < 0, 2020, 2023), 6, 1, 0, 0, 0) AS created_at"
    )
    star_edges_df = make_knows_df(spark, edges).selectExpr("*", created_at_expr)

    def train() -> DataFrame:
        train_friendship_model(
            star_edges_df, datetime(2023, 7, 1), tmp_path / "model", 200
        )
        return spark.read.parquet(str(tmp_path / "model"))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert measure_job(spark, train).shuffled_rows < 2.5 * 402 * 200


@pytest.mark.parametrize("repeats", [0, 5000], ids=["even", "hot source"])
def test_edges_to_catalog_vertices_get_dense_ids_in_one_shuffle(
    spark, tmp_path, repeats
):
    edges = [(post, tag) for post in range(200) for tag in range(100)]
    edges_df = make_knows_df(spark, edges + [(7, 7)] * repeats).selectExpr(
        "'post_hasTag_tag' relation", "*"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        ROWS_PER_TASK_SETTING: 20_000,
    }
    with session_settings(spark, settings):
        metrics = measure_job(spark, lambda: write_dense_graph(edges_df, tmp_path))
    assert sorted(row[1:] for row in metrics.rows) == [
        (src, dst, src, 200 + dst) for src, dst in edges
    ]
    assert metrics.shuffled_rows < 1.5 * len(edges)


@pytest.mark.parametrize(
    ("of_one_post", "scans"), [(0, 3), (2000, 4)], ids=["even", "hot source"]
)
def test_dense_id_assignment_limits_edge_scans(spark, tmp_path, of_one_post, scans):
    tag_edges = [("post_hasTag_tag", n % 200, n % 7) for n in range(10_000)]
    tag_edges += [("post_hasTag_tag", 7, n % 30) for n in range(of_one_post)]
    tag_edges += [
        ("post_hasTag_tag", None, 99),
        ("post_hasTag_tag", 999, None),
        ("unknown", 1, 2),
    ]
    knows_edges = [(n % 100, n % 3, None, None) for n in range(10_000)] + [
        (None, None, None, None)
    ]
    data_dir = write_tables(
        tmp_path, {"plain_edges": tag_edges, "knows_edges": knows_edges}
    )
    query = all_queries()["dense_vertex_ids"]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 20_000}):
        metrics = measure_job(spark, lambda: query.run(spark, str(data_dir)))
    assert sorted(map(tuple, metrics.rows)) == sorted(
        fetch_sql_rows(data_dir, query.sql)
    )
    assert metrics.read_rows < (scans + 0.5) * (len(tag_edges) + len(knows_edges))


@pytest.mark.parametrize("target", ["id div 3", "7L"], ids=["even", "hot target"])
def test_neighbour_aggregation_respects_configured_task_size(spark, tmp_path, target):
    input_df = spark.range(60_000).selectExpr(
        "'r' AS relation", "id AS src", f"{target} AS dst"
    )
    edges_df = write_table(input_df, tmp_path / "edges")
    settings = {"spark.edgeloom.smallTaskBytes": 50_000, ROWS_PER_TASK_SETTING: 40_000}
    with session_settings(spark, settings):
        metrics = measure_job(
            spark, lambda: write_adjacency_segments(edges_df, tmp_path / "out")
        )
    assert sum(len(row.neighbours) for row in metrics.rows) == 2 * 60_000
    assert metrics.most_shuffled_rows_per_task <= 10_000
