"""Tests for scratch storage, session settings and task failure recovery."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, current_timezone

from edgeloom import Layout, write_text_index
from edgeloom.errors import EdgeloomError
from edgeloom.operators.ranges import sample_fraction
from edgeloom.runtime import scratch
from edgeloom.runtime.session import (
    child_session,
    bind_to_session,
    run_concurrently,
    session_settings,
    compute_task_count,
)
from tests.support import read_shards

TAGS = "post_hasTag_tag"


def make_stub_session(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_directory_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert Path(scratch.shared_folder(make_stub_session("local[2]"))).parent == tmp_path
    with pytest.raises(EdgeloomError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(make_stub_session("yarn"))


def test_scratch_storage_uses_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.scratch_folder(spark, "trial").parent.mounted_path == shared_dir
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_session_settings_are_restored_after_error(spark):
    tz_key = "spark.sql.session.timeZone"
    custom_key = "spark.edgeloom.trial"
    original_tz = spark.conf.get(tz_key)
    with pytest.raises(InterruptedError), session_settings(
        spark, {tz_key: "Asia/Tokyo", custom_key: 1}
    ):
        raise InterruptedError
    assert (spark.conf.get(tz_key), spark.conf.get(custom_key, None)) == (
        original_tz,
        None,
    )


def test_task_count_scales_with_row_count(spark):
    assert [
        compute_task_count(spark, row_count) for row_count in (0, 10**9, 10**13)
    ] == [2, 500, 5_000_000]
    with pytest.raises(EdgeloomError, match="rowsPerTask to at least 40000000"):
        sample_fraction(spark, 10**13)


def test_child_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(spark, {"spark.edgeloom.trial": 1}):
        child = child_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    timezone_df = spark.range(1).select(current_timezone())
    assert child.conf.get("spark.edgeloom.trial") == "1"
    assert (timezone_df.first()[0], bind_to_session(timezone_df, child).first()[0]) == (
        "America/New_York",
        "Asia/Tokyo",
    )


def test_iteration_store_releases_only_its_own_tables(spark):
    iteration_store = scratch.IterationStore()
    external_df = scratch.store(spark.range(1))
    tables = [iteration_store.store(spark.range(1))[0] for _ in range(2)] + [
        external_df
    ]
    files = [Path(table.inputFiles()[0].removeprefix("file://")) for table in tables]
    iteration_store.release(tables[0], external_df)
    assert [file.exists() for file in files] == [False, True, True]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, tiny_tasks):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    edges = spark.range(900, numPartitions=3).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS tag"
    )
    flaky_df = edges.mapInArrow(fail_on_first_attempt, edges.schema)
    assert scratch.checkpoint_with_count(flaky_df)[1] == 900
    assert scratch.store_with_metric(flaky_df, count("*"))[1] == 900

    write_text_index(flaky_df, tmp_path, TAGS, "reverse", layout=Layout.SINGLE_FILE)
    (lines,) = read_shards(tmp_path / TAGS).values()
    pairs = sorted((str(tag), str(post)) for post, tag in edges.collect())
    assert lines[1:] == ["|".join(pair) for pair in pairs]
