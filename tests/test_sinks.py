"""Tests for writers, exports and atomic table commits. All person data is synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from edgeloom.catalog import RELATIONS
from edgeloom.errors import MalformedInputError, MissingInputError, OutputExistsError
from edgeloom.plans import upsert
from edgeloom.plans.archive import archive_delivery, unpack_delivery
from edgeloom.plans.clean import clean_edge_shards, find_invalid_edges
from edgeloom.plans.export import export_edges, export_persons
from edgeloom.sinks.shards import write_edge_shards, write_line_files
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources.tables import load_edges
from edgeloom.sources.text import read_numbered_lines
from tests.support import (
    assert_rows,
    header_only_delivery,
    make_df,
    read_shards,
    write_shards,
    write_tables,
)

NOON = datetime(2023, 5, 1, 12)
VALUES_SCHEMA = "property string, person_id bigint, ord bigint, val string"


def numbered(spark, shards):
    rows = [
        (name, *row)
        for name, lines in shards.items()
        for row in enumerate(lines, start=1)
    ]
    return make_df(spark, rows[::-1], "edge_lines")


def test_write_line_files_preserves_line_order(spark, folder, tmp_path, tiny_tasks):
    shards = {"a.csv": ["head", "é", *map(str, range(400)), "", " x"], "b.csv": ["1"]}
    write_line_files(numbered(spark, shards), folder / "out")
    assert read_shards(tmp_path / "out") == shards


def test_write_line_files_rejects_overwrite_and_path_traversal(spark, tmp_path):
    output_dir = write_shards(tmp_path / "out", {"a.csv": ["mine"]})
    with pytest.raises(FileExistsError):
        write_line_files(numbered(spark, {"a.csv": ["new"]}), output_dir)
    with pytest.raises(ValueError, match="flat folder"):
        write_line_files(numbered(spark, {"../b.csv": ["new"]}), output_dir)
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "a.csv"]
    assert read_shards(output_dir) == {"a.csv": ["mine"]}


def test_archive_round_trip_preserves_delivery(spark, tmp_path):
    shards = header_only_delivery() | {"post_1_0.csv": ["", ' "é|', ""]}
    shards["post_hasTag_tag 1%.csv"] = ["1|2"]
    archive_delivery(
        spark, write_shards(tmp_path / "source", shards), tmp_path / "data"
    )
    assert (
        read_shards(Path(unpack_delivery(spark, tmp_path / "data").mounted_path))
        == shards
    )


def test_every_edge_shard_has_one_header(spark, tmp_path, tiny_tasks):
    relations = RELATIONS[:3]
    rows = [(relations[n % 2].name, f"{n}|1") for n in range(200)]
    write_edge_shards(
        make_df(spark, rows, "relation string, line string"), tmp_path, relations
    )
    for relation in relations:
        shards = read_shards(tmp_path / relation.name)
        assert shards and all(map(relation.shards.matches, shards))
        assert {lines[0] for lines in shards.values()} == {relation.header}
        written_rows = [
            (relation.name, line) for lines in shards.values() for line in lines[1:]
        ]
        assert sorted(written_rows) == sorted(
            row for row in rows if row[0] == relation.name
        )


def test_edge_export_quarantines_invalid_edges(spark, tmp_path):
    tag_relation = "post_hasTag_tag"
    plain_edges = [
        (tag_relation, 1, 2),
        (tag_relation, None, 2),
        (tag_relation, 1, -2),
        ("person_likes_post", 1, 2),
    ]
    edges_df = load_edges(spark, write_tables(tmp_path, {"plain_edges": plain_edges}))
    with pytest.raises(MalformedInputError):
        export_edges(edges_df, tmp_path / "out", strict=True)
    export_edges(edges_df, tmp_path / "out")
    assert [*read_shards(tmp_path / "out" / tag_relation).values()] == [
        ["Post.id|Tag.id", "1|2"]
    ]
    reasons_df = spark.read.parquet(str(tmp_path / "out" / "_quarantine")).select(
        "reason"
    )
    assert_rows(reasons_df, [("null_end",), ("negative_id",), ("unexpected_relation",)])


def test_person_export_quarantines_values_containing_delimiters(spark, tmp_path):
    persons = [
        (1, ' "A', None, "f", None, NOON, ""),
        (2, "B", "B", "m", None, None, "a\nb"),
    ]
    values = [("email", 1, 2, "a"), ("email", 1, 1, "z"), ("email", 1, 3, "a;b")]
    export_persons(
        make_df(spark, persons, "persons"),
        make_df(spark, values, VALUES_SCHEMA),
        tmp_path / "out",
    )
    assert read_shards(tmp_path / "out") == {
        "person_0_0.csv": [
            "id|firstName|lastName|gender|birthday|creationDate|about|email|language",
            '1| "A||f||2023-05-01T12:00:00.000+0000||z;a|',
        ]
    }
    quarantine_dir = tmp_path / "out" / "_quarantine"
    assert_rows(
        spark.read.parquet(f"{quarantine_dir}/persons"),
        [(*persons[1], "separator_in_text")],
    )
    assert_rows(
        spark.read.parquet(f"{quarantine_dir}/values"),
        [(*values[2], "separator_in_value")],
    )


def test_clean_edge_shards_quarantines_all_invalid_lines(spark, tmp_path):
    file_name = "person_knows_person_0_0.csv"
    reason_by_line = {
        "1|2|a": None,
        "2|1|b": None,
        "1|2|c": "repeated_pair",
        "1|2": "wrong_width",
        "1||d": "empty_target",
        "01|2|e": "unknown_source",
        "1|3|f": "unknown_target",
    }
    vertices_df = numbered(
        spark, {"person_0_0.csv": ["3", "1|x", "2"], "post_0_0.csv": ["id", "3"]}
    )
    output_dir = clean_edge_shards(
        numbered(spark, {file_name: reason_by_line}), vertices_df, tmp_path / "out"
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/_quarantine").drop("relation"),
        [
            (file_name, n, line, reason)
            for n, (line, reason) in enumerate(reason_by_line.items(), start=1)
            if reason
        ],
    )
    assert find_invalid_edges(
        read_numbered_lines(spark, output_dir), vertices_df
    ).isEmpty()


def test_version_is_invisible_until_committed(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(MissingInputError):
        table.read()
    table.write(spark.range(1))
    with pytest.raises(InterruptedError), table.writing() as version_dir:
        spark.range(2).write.parquet(str(version_dir))
        raise InterruptedError
    assert table.read().count() == 1

    with pytest.raises(OutputExistsError), table.writing():
        table.write(spark.range(3))
    assert table.read().count() == 3


def test_repeated_upsert_leaves_values_unchanged(spark, tmp_path):
    lines_df = numbered(
        spark,
        {
            "person_likes_post_0.csv": [
                "1|2|2023-05-01T12:00:00.000+0100",
                "01|3|",
                "1|x|",
            ],
            "person_0_0.csv": ["id|lastName", "1|First", "1|Last", "x|Bad"],
            "person_speaks_language_0_0.csv": ["", "1|ko", "01|pt", "1|ko", "x|en"],
        },
    )
    edges_table, persons_table, lists_table = (
        VersionedTable(spark, tmp_path / name) for name in "abc"
    )
    like = ("person_likes_post", 1, 2, NOON, NOON)
    person = (1, "A", "B", "f", None, NOON, "")
    upsert.init_dated_edges(edges_table, make_df(spark, [like], "dated_edges"))
    upsert.init_persons(persons_table, make_df(spark, [person], "persons"))
    upsert.init_property_lists(
        lists_table, make_df(spark, [("language", 1, 1, "pt")], VALUES_SCHEMA)
    )
    for _ in range(2):
        upsert.upsert_dated_edges(edges_table, lines_df)
        upsert.upsert_persons(persons_table, lines_df)
        upsert.append_property_lists(lists_table, lines_df)

    expected_likes = [(2, NOON.replace(hour=11), "kept"), (3, None, "kept")]
    assert_rows(edges_table.read().drop("relation", "src"), expected_likes)
    assert_rows(
        persons_table.read(), [(1, None, "Last", None, None, None, None, "replaced")]
    )
    assert_rows(lists_table.read(), [("language", 1, ["pt", "ko"], 0)])
    for table in (edges_table, persons_table, lists_table):
        assert spark.read.parquet(f"{table.latest()}/_quarantine").count() == 1
