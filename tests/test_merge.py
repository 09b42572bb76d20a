"""Tests for the person merge and full dataset preparation jobs. All person data is synthetic."""

from __future__ import annotations

import pytest

from edgeloom import IndexKind, ListProperty, merge_vertex_properties, prepare_dataset
from edgeloom.errors import (
    MalformedInputError,
    MissingInputError,
    OutputExistsError,
    VerificationError,
)
from edgeloom.plans.prepare import verify_index, verify_merge
from tests.support import assert_rows, header_only_delivery, read_shards, write_shards

EMAILS = "person_email_emailaddress"
LANGUAGES = "person_speaks_language"
HEADER = "id|firstName|lastName"
KNOWS = "person_knows_person"
KNOWS_HEADER = "Person.id|Person.id|creationDate"
SHARDS = {
    "person_0_0.csv": [HEADER, '2|Bo|"Li', "1|Ana|"],
    "person_1_0.csv": [HEADER, "4|Dee|Roy", "3|Zoë|Kim", "", "03|Al|Oh", "3|Zoë|Kim"],
    "person_2_0.csv": [HEADER],
    "person_3_0.csv": [],
    "person_likes_post_0_0.csv": ["1|2|d"],
    f"{EMAILS}_10_0.csv": [
        "Person.id|email",
        "1|z@example.org",
        "2|b@example.org|ignored",
        "1|a@example.org",
        "99|nobody@example.org",
    ],
    f"{EMAILS}_2_0.csv": ["1|taken-for-a-header@example.org", "1|m@example.org", "4|"],
    f"{LANGUAGES}_0_0.csv": [
        "Person.id|language",
        "1|pt",
        "3|ko",
        "1|en",
        "1|pt",
        "3||x",
    ],
}
MERGED = {
    "person_0_0.csv": [
        f"{HEADER}|email|language",
        '2|Bo|"Li|b@example.org|',
        "1|Ana||z@example.org;a@example.org;m@example.org|pt;en;pt",
    ],
    "person_1_0.csv": [
        f"{HEADER}|email|language",
        "4|Dee|Roy||",
        "3|Zoë|Kim||ko;",
        "||",
        "03|Al|Oh||",
        "3|Zoë|Kim||ko;",
    ],
    "person_2_0.csv": [f"{HEADER}|email|language"],
    "person_3_0.csv": [],
}


@pytest.fixture
def source(tmp_path):
    return write_shards(tmp_path / "source", SHARDS)


def test_merge_and_rerun(spark, source, tmp_path, tiny_splits):
    out = tmp_path / "out"
    merge_vertex_properties(spark, source, out)
    assert read_shards(out) == MERGED
    with pytest.raises(OutputExistsError):
        merge_vertex_properties(spark, source, out)

    write_shards(out, {"person_9_0.csv": ["stale"], "notes.txt": ["mine"]})
    merge_vertex_properties(spark, source, out, overwrite=True)
    assert read_shards(out) == {**MERGED, "notes.txt": ["mine"]}
    assert_rows(
        spark.read.parquet(str(out / "_quarantine")),
        [(f"{EMAILS}_2_0.csv", 3, "4|", "too_few_fields")],
    )


@pytest.mark.parametrize("missing", ["person_0", EMAILS, LANGUAGES])
def test_missing_table_writes_nothing(spark, tmp_path, missing):
    shards = {
        name: lines
        for name, lines in header_only_delivery().items()
        if missing not in name
    }
    source = write_shards(tmp_path / "source", shards)
    for job in (merge_vertex_properties, prepare_dataset):
        with pytest.raises(MissingInputError):
            job(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_rejects_source_directory_as_output(spark, source, tmp_path):
    (tmp_path / "link").symlink_to(source)
    for out in (source, f"file://{source}/../source/", tmp_path / "link"):
        with pytest.raises(ValueError, match="source folder"):
            merge_vertex_properties(spark, source, out, overwrite=True)
    assert read_shards(source) == SHARDS


def test_strict_merge_fails_on_invalid_utf8(spark, tmp_path):
    source = write_shards(tmp_path / "source", header_only_delivery())
    # Synthetic record encoded as Latin-1 instead of UTF-8.
    (source / "person_1_0.csv").write_bytes("id|name\n1|Zoë\n".encode("latin-1"))
    with pytest.raises(MalformedInputError, match="invalid_utf8"):
        merge_vertex_properties(spark, source, tmp_path / "out", strict=True)
    assert not [*(tmp_path / "out").iterdir()]


def test_merges_long_list_and_large_shard_for_non_person_label(
    spark, tmp_path, tiny_tasks
):
    words = [f"w{n * 37 % 101}" for n in range(600)]
    ids = [str(n * 7 % 300) for n in range(300)]
    shards = {
        "forum_0_0.csv": ["id", *ids],
        "topics_0_0.csv": ["", *(f"5|{w}" for w in words)],
    }
    source = write_shards(tmp_path / "source", shards)
    topics = [ListProperty("topic", "topics")]
    merge_vertex_properties(spark, source, tmp_path / "out", "forum", topics)
    expected = [f"{forum}|{';'.join(words) if forum == '5' else ''}" for forum in ids]
    assert read_shards(tmp_path / "out") == {"forum_0_0.csv": ["id|topic", *expected]}


def test_success_marker_is_written_only_for_complete_dataset(spark, tmp_path):
    source = write_shards(tmp_path / "source", header_only_delivery() | SHARDS)
    out = tmp_path / "out"
    with pytest.raises(MalformedInputError):
        prepare_dataset(spark, source, out, strict=True)
    assert not (out / "_SUCCESS").exists()

    manifest = prepare_dataset(spark, source, out, resume=True)
    assert (out / "_SUCCESS").exists() and manifest.count() == 26
    assert read_shards(out / "merged") == MERGED
    likes = [(kind, "person_likes_post", 1, 1) for kind in ("forward", "reverse")]
    assert_rows(manifest.filter("data_lines > 0"), [*likes, ("merged", "person", 7, 6)])


@pytest.mark.parametrize(
    "files",
    [
        [[KNOWS_HEADER, "1|2", "1|3", "2|1"]],
        [[KNOWS_HEADER, "1|2", "2|1", "1|3", "3|1"]],
        [[KNOWS_HEADER, "2|1", "3|1"], [KNOWS_HEADER, "1|2", "1|3"]],
        [[KNOWS_HEADER, "1|2"], [KNOWS_HEADER, "1|3", "2|1", "3|1"]],
        [[KNOWS_HEADER, "1|2", "1|3"], ["2|1", KNOWS_HEADER, "3|1"]],
        [["a|b", "1|2", "1|3", "2|1", "3|1"]],
    ],
    ids=[
        "lost line",
        "lines unordered",
        "files unordered",
        "split key",
        "late header",
        "header",
    ],
)
def test_verify_index_detects_corruption(spark, tmp_path, files):
    source = write_shards(tmp_path / "source", {f"{KNOWS}.csv": ["1|2", "1|3"]})
    shards = {f"{KNOWS}-r-{n:05d}": lines for n, lines in enumerate(files)}
    write_shards(tmp_path / "index" / KNOWS, {**shards, "_SUCCESS": []})
    with pytest.raises(VerificationError):
        verify_index(spark, source, tmp_path / "index", IndexKind.DUAL)


def test_verify_merge_detects_missing_persons(spark, source, tmp_path):
    merged_dir = write_shards(
        tmp_path / "merged", {**MERGED, "person_0_0.csv": [HEADER]}
    )
    with pytest.raises(VerificationError):
        verify_merge(spark, source, merged_dir)


def test_merges_large_shard_on_every_file_system(spark, folder, tmp_path, tiny_tasks):
    shards = {
        "person_0_0.csv": ["id", *map(str, range(300))],
        "person_email_emailaddress_0_0.csv": ["id|email", "299|b", "299|a"],
        "person_speaks_language_0_0.csv": ["id|language"],
    }
    write_shards(tmp_path / "source", shards)
    merge_vertex_properties(spark, folder / "source", folder / "out")
    expected = ["id|email|language", *(f"{n}||" for n in range(299)), "299|b;a|"]
    assert read_shards(tmp_path / "out") == {"person_0_0.csv": expected}
