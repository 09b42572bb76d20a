"""Tests for reading shards and indexes. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from edgeloom import (
    Quarantine,
    Relation,
    scan_edges,
    scan_persons,
    scan_properties,
    scan_vertices,
)
from edgeloom.errors import MalformedInputError, MissingInputError
from edgeloom.functions.values import (
    format_time,
    parse_date,
    parse_id,
    parse_time,
    parse_year,
)
from edgeloom.runtime.files import Location
from edgeloom.runtime.session import session_settings
from edgeloom.sources.indexes import index_runs, inspect_index, read_index
from edgeloom.sources.text import read_numbered_lines
from tests.support import assert_rows, make_df, write_shards

LIKES = "person_likes_post"


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "-1", "+1", "1 ", "1\n", "\N{FULLWIDTH DIGIT SEVEN}"],
        ),
        (parse_year, {"0042": 42, "2020": 2020}, ["42", "20200", "-202"]),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09T"],
        ),
        (
            parse_time,
            {
                "2024-03-10T02:30:00.250+0000": datetime(
                    2024, 3, 10, 2, 30, 0, 250_000
                ),
                "2023-12-31T23:45:00.000-0030": datetime(2024, 1, 1, 0, 15),
                "2024-01-01T18:00:00.000+1800": datetime(2024, 1, 1),
            },
            [
                "2024-01-01T00:00:00.000+1801",
                "2024-01-01T24:00:00.000+0000",
                "2024-04-31T00:00:00.000+0000",
                "2024-01-01T00:00:00.000+00:00",
            ],
        ),
    ],
    ids=["id", "year", "date", "time"],
)
def test_parsers_accept_only_exact_format(spark, parse, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, "", None])
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_rows(input_df.select("text", parse(col("text"))), expected.items())


def test_format_time_truncates_to_milliseconds(spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10T02:30:00.000+0000",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "1969-12-31T23:59:59.999+0000",
        datetime(987, 1, 2, 3, 4, 5, 100_000): "0987-01-02T03:04:05.100+0000",
        None: None,
    }
    input_df = make_df(
        spark, [(timestamp,) for timestamp in expected], "time timestamp_ntz"
    )
    assert_rows(input_df.select("time", format_time(col("time"))), expected.items())


def test_scan_edges_raises_drops_or_quarantines_on_malformed_input(spark, tmp_path):
    lines = [
        "1|2|d",
        "Person.id|Post.id|creationDate",
        "007||",
        "1|2",
        "1|2|d|e",
        "",
        "-1|2|d",
    ]
    source_dir = write_shards(tmp_path / "source", {f"{LIKES}_0.csv": lines})
    valid_rows = [(LIKES, "1", "2", "d"), (LIKES, "007", None, None)]

    with pytest.raises(MalformedInputError, match="wrong_width"):
        scan_edges(spark, source_dir, [LIKES])
    with pytest.raises(ValueError, match="on_malformed"):
        scan_edges(spark, source_dir, [LIKES], on_malformed="ignore")
    assert_rows(scan_edges(spark, source_dir, [LIKES], on_malformed="drop"), valid_rows)

    typed_df = scan_edges(
        spark, source_dir, [LIKES], True, Quarantine(tmp_path / "rejects")
    )
    assert typed_df.isEmpty()
    reasons = ["bad_property", None, "bad_id", "wrong_width", "wrong_width"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")),
        [
            (LIKES, f"{LIKES}_0.csv", line, reason)
            for line, reason in zip(lines, reasons)
            if reason
        ],
    )


def test_scan_edges_supports_multiple_properties(spark, tmp_path):
    source_dir = write_shards(tmp_path, {"rates.csv": ["1|2|5|mon", "1|3||", "1|4|5"]})
    relation = Relation("rates", "User.id|Film.id|stars|day")
    edges_df = scan_edges(spark, source_dir, [relation], on_malformed="drop")
    assert_rows(edges_df, [("rates", "1", "2", "5|mon"), ("rates", "1", "3", "|")])


@pytest.mark.parametrize(
    "scan", [scan_edges, scan_vertices, scan_persons, scan_properties]
)
def test_scan_raises_on_missing_shards(spark, tmp_path, scan):
    write_shards(
        tmp_path, {f"{LIKES}.csv": [], "person_email_emailaddress_0_0.csv": []}
    )
    with pytest.raises(MissingInputError):
        scan(spark, tmp_path)


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, tiny_splits):
    shards = {
        "a.csv": [f"{n}|{'é' * (n * 7 % 40)}" for n in range(30)],
        "b +%20.csv": ["h" * 200, "", "", "x"],
    }
    write_shards(tmp_path, shards)
    (tmp_path / "c.csv").write_bytes(b"first\r\nsecond\r\nno line end")
    shards["c.csv"] = ["first", "second", "no line end"]
    assert_rows(
        read_numbered_lines(spark, tmp_path, headers=True),
        [
            (name, *row, lines[0])
            for name, lines in shards.items()
            for row in enumerate(lines, 1)
        ],
    )


def test_numbered_lines_are_read_only_once(spark, tmp_path):
    file_names = [f"{n}.csv" for n in range(8)]
    lines_df = read_numbered_lines(
        spark, write_shards(tmp_path, dict.fromkeys(file_names, "abc"))
    )
    write_shards(tmp_path, dict.fromkeys(file_names, "x"))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert_rows(
            lines_df,
            [(name, *row) for name in file_names for row in enumerate("abc", 1)],
        )


def test_index_runs_preserve_file_order(spark, tmp_path, tiny_splits, tiny_tasks):
    runs = [(1, "9", 30), (2, "1", 1), (3, "", 2), (4, "9", 21), (5, "10", 3)]
    edges = [
        (run_no, f"{key}|5") for run_no, key, length in runs for _ in range(length)
    ]
    lines = [line for _, line in edges]
    files = {"r-0": ["A|B", *lines[:40]], "r-1": ["A|B"], "r-2": ["A|B", *lines[40:]]}
    index_dirs = [
        Location(spark, write_shards(tmp_path / name, files)) for name in ("one", "two")
    ]

    assert_rows(
        read_index(spark, index_dirs),
        [(d.name, *edge) for d in index_dirs for edge in edges],
    )
    offsets_df = index_runs(spark, index_dirs[:1]).select(
        "run_no", "edges_before", "bytes_before"
    )
    assert_rows(
        offsets_df, [(1, 0, 0), (2, 30, 120), (3, 31, 124), (4, 33, 130), (5, 54, 214)]
    )


@pytest.mark.parametrize("split_bytes", [48, 10**6])
def test_manifest_is_computed_in_single_scan(spark, tmp_path, tiny_tasks, split_bytes):
    lines = [
        f"{key}|5"
        for key, length in enumerate([3, 50, 20, 1], 1)
        for _ in range(length)
    ]
    files_by_relation = {
        "sound": {"r-0": ["A|B", *lines[:53]], "r-1": ["A|B", *lines[53:]]},
        "torn": {"r-0": ["A|B", *lines[:30], "A|B"], "r-1": [*lines[30:], "0|5"]},
        "bare": {"r-0": ["A|B"]},
    }
    index_dirs = [
        Location(spark, write_shards(tmp_path / name, files))
        for name, files in files_by_relation.items()
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        manifest_df = inspect_index(spark, index_dirs)
    assert not manifest_df.inputFiles()
    assert_rows(
        manifest_df,
        [
            ("sound", "A|B", 74, 4, 50, "1", "4", 296, 0),
            ("torn", None, 75, 5, 50, "1", "0", 300, 2),
            ("bare", "A|B", 0, 0, 0, None, None, 0, 0),
        ],
    )
