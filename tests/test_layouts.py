"""Tests for layout job output files."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyarrow import parquet

from edgeloom.layouts.dense_ids import write_dense_graph
from edgeloom.layouts.subsets import split_snapshot
from edgeloom.plans.reshard import reshard_delivery
from edgeloom.queries import layouts, vertices
from edgeloom.sources.tables import load_edges
from tests.examples import SMALL_GRAPH_TABLES, POST_LIKES, TAGS, EXAMPLE_TABLES, day
from tests.support import (
    assert_rows,
    read_shards,
    fetch_sql_rows,
    write_shards,
    write_tables,
)


def test_writes_dense_id_mapping(spark, tmp_path):
    write_dense_graph(
        load_edges(spark, write_tables(tmp_path, SMALL_GRAPH_TABLES)), tmp_path / "out"
    )
    expected = [
        ("Person", 1),
        ("Person", 2),
        ("Post", 1),
        ("Post", 2),
        ("Tag", 5),
        ("Tag", 6),
    ]
    mapping_df = spark.read.parquet(str(tmp_path / "out" / "vertices"))
    assert_rows(
        mapping_df, [(*vertex, dense_id) for dense_id, vertex in enumerate(expected)]
    )


def test_log_files_are_sorted_in_replay_order(spark, tmp_path, tiny_tasks):
    likes = [(POST_LIKES, n % 7, n, day(n * 37 % 365), day(0)) for n in range(900)]
    edges = load_edges(
        spark, write_tables(tmp_path, {"dated_edges": likes}), ["dated_edges"]
    )
    split_snapshot(edges, cutoff := datetime(2023, 3, 1), tmp_path / "out")

    files = sorted((tmp_path / "out" / "log").glob("*.parquet"))
    log = [row for file in files for row in parquet.read_table(file).to_pylist()]
    expected = sorted((ts, src, dst) for _, src, dst, ts, _ in likes if ts >= cutoff)
    assert len(files) > 1 and [row["replay_no"] for row in log] == [
        *range(1, len(expected) + 1)
    ]
    assert [(row["created_at"], row["src"], row["dst"]) for row in log] == expected
    snapshot = parquet.read_table(
        tmp_path / "out" / "snapshot" / f"relation={POST_LIKES}"
    )
    assert len(snapshot) == len(likes) - len(expected)


def test_messages_are_partitioned_by_kind(spark, tmp_path):
    messages = layouts.message_table(spark, str(write_tables(tmp_path, EXAMPLE_TABLES)))
    assert {file.split("/")[-2] for file in messages.inputFiles()} == {
        "kind=post",
        "kind=comment",
    }


def test_resharded_files_are_balanced_and_ordered(spark, tmp_path, tiny_tasks):
    rng = Random(1)
    edges = [f"{n}|{'é' * rng.choice([1, 1, 1, 40])}" for n in range(400)]
    shards = {
        f"{TAGS}_10.csv": ["Post.id|Tag.id", *edges[:390], "", "remark"],
        f"{TAGS}_9.csv": edges[390:],
        f"{POST_LIKES}_0_0.csv": [],
        "person_0_0.csv": ["id|b", "", "1|x"],
        "person_1_0.csv": ["id|a", "2|y"],
        "forum_0_0.csv": ["id|title"],
        "person_speaks_language_0_0.csv": ["1|lost", "1|ko"],
        "notes.csv": ["1|2"],
    }
    source = write_shards(tmp_path / "source", shards)
    out = tmp_path / "out"
    with pytest.raises(ValueError, match="folder of its own"):
        reshard_delivery(spark, source, source)
    reshard_delivery(spark, source, out, pieces=12)

    files = read_shards(out)
    tag_shards = [files.pop(name) for name in sorted(files) if name.startswith(TAGS)]
    assert len(tag_shards) == 12 and {shard[0] for shard in tag_shards} == {
        "Post.id|Tag.id"
    }
    assert [line for shard in tag_shards for line in shard[1:]] == edges
    line_sizes = [
        [len(line.encode()) + 1 for line in shard[1:]] for shard in tag_shards
    ]
    assert max(map(sum, line_sizes)) <= sum(map(sum, line_sizes)) / 12 + max(
        map(max, line_sizes)
    )
    assert files == {
        f"{POST_LIKES}_0_0.csv": ["Person.id|Post.id|creationDate"],
        "person_0_00.csv": ["id|a", "2|y"],
        "person_1_00.csv": ["id|b", ""],
        "person_1_02.csv": ["id|b", "1|x"],
        "forum_0_0.csv": ["id|title"],
        "person_speaks_language_0_00.csv": ["Person.id|language", "1|ko"],
    }


def test_resharding_preserves_line_order(spark, data_root):
    data_dir = data_root / "sf0.001"
    result_df = vertices.reshard_delivery(spark, str(data_dir))
    assert_rows(
        result_df.drop("piece_no"),
        fetch_sql_rows(data_dir, vertices.LINES_IN_GROUP_ORDER_SQL),
    )
