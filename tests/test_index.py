"""Tests for index job output files. Dates are never parsed, so placeholders like d1 are used."""

from __future__ import annotations

from datetime import datetime
from itertools import chain, pairwise
from random import Random

import pytest
from pyarrow import parquet

from edgeloom import IncrementalIndex, Layout, Relation, index_dataset
from edgeloom.errors import MalformedInputError, MissingInputError, OutputExistsError
from edgeloom.plans.table_index import write_columnar_index, write_text_index
from edgeloom.sinks.tables import VersionedTable
from tests.support import assert_rows, make_df, read_shards, write_shards

LIKES = "person_likes_post"
TAGS = "post_hasTag_tag"
KNOWS = "person_knows_person"
LIKES_HEADER = "Person.id|Post.id|creationDate"
REVERSED_HEADER = "Post.id|Person.id|creationDate"
KNOWS_HEADER = "Person.id|Person.id|creationDate"
SHARDS = {
    f"{LIKES}_0_0.csv": [LIKES_HEADER, "2|100|d1", "10|20|d2", "1|100|d3"],
    f"{LIKES}_1_0.csv": ["2|3|d4", LIKES_HEADER, "-5|3|d5", "2|100|d1"],
    f"{LIKES}_1_0.csv.tmp": ["9|9|d9"],
    f"{KNOWS}_0_0.csv": [KNOWS_HEADER, "1|2|d1", "2|1|d2", "3|3|d3", "1|10|d4"],
    f"{TAGS}_0_0.csv": ["4|5", "6"],
}


@pytest.fixture
def source(tmp_path):
    return write_shards(tmp_path / "source", SHARDS)


@pytest.mark.parametrize(
    ("kind", "relation", "file_name", "expected"),
    [
        (
            "forward",
            LIKES,
            f"{LIKES}_fidx-r-00000",
            f"{LIKES_HEADER} 1|100|d3 10|20|d2 2|100|d1 2|100|d1 2|3|d4",
        ),
        (
            "reverse",
            LIKES,
            f"{LIKES}_ridx-r-00000",
            f"{REVERSED_HEADER} 100|1|d3 100|2|d1 100|2|d1 20|10|d2 3|2|d4",
        ),
        (
            "dual",
            KNOWS,
            f"{KNOWS}-r-00000",
            f"{KNOWS_HEADER} 1|10|d4 1|2|d1 1|2|d2 10|1|d4 2|1|d1 2|1|d2 3|3|d3 3|3|d3",
        ),
    ],
    ids=["forward", "reverse", "dual"],
)
def test_single_file_layout(
    spark, source, tmp_path, kind, relation, file_name, expected
):
    index_dataset(
        spark, source, tmp_path / "out", kind, [relation], layout=Layout.SINGLE_FILE
    )
    assert read_shards(tmp_path / "out" / relation) == {file_name: expected.split()}


@pytest.mark.parametrize(
    ("kind", "kept", "set_aside"),
    [
        ("forward", ["1||d", "2|", "3|2|", "4|2|d|e", '5 |"q|#', "7x|y|d"], ["6"]),
        ("reverse", ["|1|d", '"q|5 |#', "2|3", "2|4|d|e", "y|7x|d"], ["2|", "6"]),
    ],
)
def test_handles_malformed_lines(spark, tmp_path, kind, kept, set_aside):
    # Synthetic bad input: irregular field counts and IDs, then lines no job parses as edges.
    lines = ["7x|y|d", "1||d", "2|", "3|2|", "4|2|d|e", '5 |"q|#', "6"]
    lines += ["", "|", "abc", "-1|2|d", "|2|d", " 1|2|d", "７|2|d"]
    source = write_shards(tmp_path / "source", {f"{LIKES}.csv": lines})
    index_dataset(spark, source, tmp_path / "out", kind, [LIKES])

    files = read_shards(tmp_path / "out" / LIKES).values()
    assert [line for file in files for line in file[1:]] == kept
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "_quarantine")),
        [(f"{LIKES}.csv", line, "too_few_fields", LIKES) for line in set_aside],
    )


@pytest.mark.parametrize("layout", Layout)
def test_hot_keys_on_every_file_system(spark, folder, tmp_path, tiny_tasks, layout):
    rng = Random(1)
    lines = [f"{rng.randrange(300)}|{n}|d" for n in range(700)]
    lines += [f"15|{n}|d" for n in range(700)] + ["99|1|same"] * 700
    rng.shuffle(lines)
    shards = {f"{LIKES}_{n}.csv": lines[n::4] for n in range(4)}
    write_shards(tmp_path / "source", shards)
    index_dataset(
        spark, folder / "source", folder / "out", "forward", [LIKES], layout=layout
    )

    files = list(read_shards(tmp_path / "out" / LIKES).values())
    assert {file[0] for file in files} == {LIKES_HEADER}
    output_lines = [line for file in files for line in file[1:]]
    assert output_lines == sorted(lines, key=lambda line: (line.split("|")[0], line))
    keys = [{line.split("|")[0] for line in file[1:]} for file in files]
    split_keys = set(chain.from_iterable(a & b for a, b in pairwise(keys)))
    assert split_keys == ({"15", "99"} if layout is Layout.EVEN_FILES else set())
    assert (len(files) == 1) == (layout is Layout.SINGLE_FILE)


def test_empty_relation_writes_header_only(spark, tmp_path):
    source = write_shards(tmp_path / "source", {f"{TAGS}.csv": []})
    index_dataset(spark, source, tmp_path / "out", "reverse", [TAGS])
    assert read_shards(tmp_path / "out" / TAGS) == {
        f"{TAGS}_ridx-r-00000": ["Tag.id|Post.id"]
    }


def test_custom_relations_with_special_characters_in_paths(spark, tmp_path):
    rates = Relation("rates", "User.id|Film.id|stars|day")
    rates_up = Relation("rates_up", "A|B")
    shards = {"rates_0.csv": ["1|2|5|mon"], "rates_up_0.csv": ["3|4"]}
    source = write_shards(tmp_path / "in [1] é%20", shards)
    out = tmp_path / "out {a,b} *"
    index_dataset(spark, source, out, "reverse", [rates, rates_up])
    assert [*read_shards(out / "rates").values()] == [
        ["Film.id|User.id|stars|day", "2|1|5|mon"]
    ]
    assert [*read_shards(out / "rates_up").values()] == [["B|A", "4|3"]]


@pytest.mark.parametrize(
    ("kind", "relations", "error"),
    [
        ("sideways", [LIKES], ValueError),
        ("forward", [LIKES, "person_blocks_person"], ValueError),
        ("forward", [], ValueError),
        ("forward", [LIKES, "person_likes_comment"], MissingInputError),
    ],
)
def test_invalid_request_writes_nothing(
    spark, source, tmp_path, kind, relations, error
):
    with pytest.raises(error):
        index_dataset(spark, source, tmp_path / "out", kind, relations)
    assert not (tmp_path / "out").exists()


def test_rejects_existing_output_directory(spark, source, tmp_path):
    write_shards(tmp_path / "out" / TAGS, {"mine.txt": ["keep"]})
    with pytest.raises(OutputExistsError):
        index_dataset(spark, source, tmp_path / "out", "reverse", [LIKES, TAGS])
    assert [path.name for path in (tmp_path / "out").rglob("*")] == [TAGS, "mine.txt"]


def test_strict_mode_failure_preserves_completed_relations(spark, source, tmp_path):
    with pytest.raises(MalformedInputError, match=f"{TAGS}_0_0.csv"):
        index_dataset(
            spark,
            source,
            tmp_path / "out",
            "reverse",
            [LIKES, TAGS, KNOWS],
            strict=True,
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [LIKES]
    assert (tmp_path / "out" / LIKES / "_SUCCESS").exists()


def test_read_failure_preserves_completed_relations(spark, source, tmp_path):
    # An invalid checksum file makes reading this shard fail.
    (source / f".{TAGS}_0_0.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    with pytest.raises(Exception, match=f"{TAGS}_0_0.csv"):
        index_dataset(spark, source, tmp_path / "out", "reverse", [LIKES, TAGS, KNOWS])
    assert [path.parent.name for path in (tmp_path / "out").rglob("_SUCCESS")] == [
        LIKES
    ]


def test_keys_longer_than_range_boundaries_stay_sorted(spark, tmp_path, tiny_tasks):
    lines = [f"{n}|{'7' * 200 if n % 4 else ''}{n % 30}" for n in range(900)]
    source = write_shards(
        tmp_path / "source", {f"{TAGS}_{n}.csv": lines[n::3] for n in range(3)}
    )
    index_dataset(
        spark, source, tmp_path / "out", "reverse", [TAGS], layout=Layout.EVEN_FILES
    )
    files = read_shards(tmp_path / "out" / TAGS).values()
    keys = [line.split("|")[0] for file in files for line in file[1:]]
    assert len(files) > 1 and keys == sorted(line.split("|")[1] for line in lines)


def test_resume_rebuilds_only_incomplete_relations(spark, source, tmp_path):
    out = tmp_path / "out"
    relations = [LIKES, TAGS, KNOWS]

    def fail_on_tags(relation_dir):
        if relation_dir.name == TAGS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        index_dataset(spark, source, out, "reverse", relations, check=fail_on_tags)
    write_shards(out / TAGS, {f"{TAGS}_ridx-r-00009": ["Tag.id|Post.id", "5|4"]})
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in (out / LIKES).iterdir()
    }

    resumed_run = index_dataset(spark, source, out, "reverse", relations, resume=True)
    assert resumed_run.built == [TAGS, KNOWS]
    assert {
        file: file.stat().st_mtime_ns for file in (out / LIKES).iterdir()
    } == original_mtimes
    assert [*read_shards(out / TAGS).values()] == [["Tag.id|Post.id", "5|4"]]
    assert spark.read.parquet(str(out / "_quarantine")).count() == 1
    assert (
        index_dataset(spark, source, out, "reverse", relations, resume=True).built == []
    )
    with pytest.raises(OutputExistsError):
        index_dataset(spark, source, out, "forward", relations, resume=True)


def test_incremental_index(spark, source, tmp_path):
    index = IncrementalIndex(spark, tmp_path / "index", "reverse", [LIKES, TAGS])
    assert len(index.update(source)) == 3
    initial_paths = {name: str(path) for name, path in index.folders().items()}

    write_shards(
        source, {f"{LIKES}_0_0.csv": ["8|8|never read"], f"{LIKES}_late_0.csv": ["7"]}
    )
    with pytest.raises(MalformedInputError):
        index.update(source, strict=True)
    assert {name: str(path) for name, path in index.folders().items()} == initial_paths

    write_shards(source, {f"{LIKES}_late_0.csv": ["2|3|d4", "7||d6"]})
    assert index.update(source) == [f"{LIKES}_late_0.csv"]
    assert index.update(source) == []
    assert str(index.folders()[TAGS]) == initial_paths[TAGS]
    latest_dir = (
        tmp_path / "index" / VersionedTable(spark, tmp_path / "index").latest().name
    )
    edges = [
        line for file in read_shards(latest_dir / LIKES).values() for line in file[1:]
    ]
    assert edges == [
        "|7|d6",
        "100|1|d3",
        "100|2|d1",
        "100|2|d1",
        "20|10|d2",
        "3|2|d4",
        "3|2|d4",
    ]
    with pytest.raises(ValueError, match="reverse"):
        IncrementalIndex(spark, tmp_path / "index", "forward").folders()


def test_text_index_from_typed_table(spark, tmp_path):
    rows = [
        (2, "10", datetime(2024, 1, 2)),
        (3, "1", None),
        (-1, "1", None),
        (4, "a|b", None),
    ]
    edges = make_df(
        spark, [*rows, (5, None, None)], "a bigint, b string, at timestamp_ntz"
    )
    with pytest.raises(MalformedInputError):
        write_text_index(edges, tmp_path, KNOWS, "dual")
    write_text_index(
        edges, tmp_path, KNOWS, "dual", layout=Layout.SINGLE_FILE, on_malformed="drop"
    )
    timestamp = "2024-01-02T00:00:00.000+0000"
    expected = [KNOWS_HEADER, "1|3", f"10|2|{timestamp}", f"2|10|{timestamp}", "3|1"]
    assert read_shards(tmp_path / KNOWS) == {f"{KNOWS}-r-00000": expected}


def test_columnar_index_keeps_hot_vertex_in_one_file(
    spark, folder, tmp_path, tiny_tasks
):
    edges = [("a", n % 40 - 3, n) for n in range(400)] + [
        ("a", 10, n) for n in range(700)
    ]
    edges += [("b/c", 1, 1)]
    write_columnar_index(make_df(spark, edges, "plain_edges"), folder / "out", "src")

    tables = [
        parquet.read_table(f)
        for f in sorted((tmp_path / "out" / "a").glob("*.parquet"))
    ]
    keys = [table["src"].to_pylist() for table in tables]
    assert len(tables) > 1 and all(prev[-1] < curr[0] for prev, curr in pairwise(keys))
    assert [*chain(*keys)] == sorted(
        src for relation, src, _ in edges if relation == "a"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out"), recursiveFileLookup=True), edges
    )


def test_text_ordered_index_keeps_each_source_vertex_in_one_file(
    spark, tmp_path, tiny_tasks
):
    edges = make_df(spark, [("a", n % 23, n) for n in range(1000)], "plain_edges")
    write_columnar_index(edges, tmp_path, "src", order="text")
    files = sorted((tmp_path / "a").glob("*.parquet"))
    keys = [
        key
        for file in files
        for key in parquet.read_table(file)["src"].unique().to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(range(23), key=str)
