"""End-to-end CLI tests that produce each output type from synthetic input."""

from __future__ import annotations

import re

import pytest

from edgeloom.cli import main
from tests.support import header_only_delivery, read_shards, write_shards, write_tables

TAGS = "post_hasTag_tag"


@pytest.fixture
def source(spark, tmp_path):
    shards = header_only_delivery() | {
        f"{TAGS}_1_0.csv": ["1|2", "3"],
        "post_1_0.csv": ["id", "1"],
    }
    return write_shards(tmp_path / "source", shards)


def test_index_options(source, tmp_path, capsys):
    command = (
        f"index reverse {source} {tmp_path}/out --layout single-file --relations {TAGS}"
    )
    assert main([*command.split(), "--strict"]) == 1
    assert "too_few_fields" in capsys.readouterr().err
    assert main(command.split()) == 0
    assert [*read_shards(tmp_path / "out" / TAGS).values()] == [
        ["Tag.id|Post.id", "2|1"]
    ]
    assert main(command.split()) == 1
    assert main([*command.split(), "--resume"]) == 0


@pytest.mark.parametrize(
    ("command", "leaves"),
    [
        ("update-index dual", "version-*/person_knows_person/_SUCCESS"),
        ("merge", "person_0_0.csv"),
        ("audit", "dangling_edges/_SUCCESS"),
        ("clean", f"{TAGS}_0_0.csv"),
        ("load", f"edges/relation={TAGS}"),
        ("ingest", f"edges/relation={TAGS}"),
    ],
)
def test_delivery_commands_write_expected_output(source, tmp_path, command, leaves):
    assert main([*command.split(), str(source), str(tmp_path / "out")]) == 0
    assert [*(tmp_path / "out").glob(leaves)]


@pytest.mark.parametrize("command", ["prepare", "clean", "audit"])
def test_rejects_non_empty_output_directory(source, command, capsys):
    original_shards = read_shards(source)
    assert main([command, str(source), str(source)]) == 1
    assert (
        "is not empty" in capsys.readouterr().err
        and read_shards(source) == original_shards
    )


def test_export_and_query_commands(spark, tmp_path):
    data_dir = str(write_tables(tmp_path, {"plain_edges": [(TAGS, 1, 2)]}))
    assert main(["export", data_dir, f"{tmp_path}/text"]) == 0
    shards = read_shards(tmp_path / "text" / "edges" / TAGS)
    assert shards == {f"{TAGS}_0_0.csv": ["Post.id|Tag.id", "1|2"]}
    assert (
        main(["query", "relation_statistics", data_dir, "--out", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().relation == TAGS


def test_usage(capsys):
    assert main(["queries"]) == 0
    assert "reverse_index" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["index", "sideways", "in", "out"])
