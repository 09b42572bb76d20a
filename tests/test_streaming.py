"""Streaming tests for late data, restarts and batch replay. All person data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from edgeloom.catalog import EDGE_SHARDS
from edgeloom.runtime.files import Location
from edgeloom.sources.tables import SCHEMAS
from edgeloom.streaming.arrivals import watch_shards, watch_table
from edgeloom.streaming.batch_table import BatchTable, sum_increments
from edgeloom.streaming.loads import DailyLikes, DistinctEdges, FriendCounts
from edgeloom.streaming.sessions import LikeSessions
from edgeloom.streaming.shards import EdgeIngest, PersonMergeStream, ReverseIndexStream
from tests.support import arrow_table, assert_rows, make_df, read_shards, write_shards

LIKES = "person_likes_post"
TAGS = "post_hasTag_tag"
MINUTES_PER_WEEK = 7 * 24 * 60


def make_timestamp(minutes: int) -> datetime:
    return datetime(2023, 3, 12, 2) + timedelta(minutes=minutes)


def make_like_event(
    message_id: int, event_minute: int | None, load_minute: int
) -> tuple:
    return (
        LIKES,
        1,
        message_id,
        None if event_minute is None else make_timestamp(event_minute),
        make_timestamp(load_minute),
    )


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a job on two batches, inject a failure just after the second is written, then restart."""

    def run_with_restart(
        job_type, table: str, first_batch: list[tuple], second_batch: list[tuple]
    ):
        source_dir = write_shards(tmp_path / "inbox", {})
        original_commit = BatchTable.commit

        def run_job():
            job = job_type(spark, tmp_path / "job", state_partitions=2)
            job.run(watch_table(spark, source_dir, SCHEMAS[table]))
            return job

        def commit_and_fail(*args):
            original_commit(*args)
            raise InterruptedError

        parquet.write_table(
            arrow_table(first_batch, SCHEMAS[table]), source_dir / "first.parquet"
        )
        run_job()
        parquet.write_table(
            arrow_table(second_batch, SCHEMAS[table]), source_dir / "second.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "commit", commit_and_fail)
            run_job()
        return run_job()

    return run_with_restart


def test_distinct_edges_are_not_updated_by_later_duplicates(feed):
    first_batch = [
        make_like_event(1, None, 10),
        make_like_event(1, 5, 10),
        make_like_event(1, 1, 20),
        make_like_event(2, None, 10),
        make_like_event(None, 1, 1),
    ]
    job = feed(
        DistinctEdges,
        "dated_edges",
        first_batch,
        [make_like_event(2, 0, 30), make_like_event(3, 0, 30)] * 2,
    )
    assert_rows(
        job.read(),
        [
            make_like_event(1, 5, 10),
            make_like_event(2, None, 10),
            make_like_event(3, 0, 30),
        ],
    )


def test_friend_counts_ignore_duplicates(feed):
    first_batch = [
        (1, 2, make_timestamp(5), make_timestamp(9)),
        (3, 3, make_timestamp(5), make_timestamp(9)),
    ]
    second_batch = [
        (2, 1, make_timestamp(-MINUTES_PER_WEEK), make_timestamp(20)),
        (1, 4, None, make_timestamp(20)),
    ]
    job = feed(FriendCounts, "knows_edges", first_batch, second_batch)
    time_range = make_timestamp(-MINUTES_PER_WEEK), make_timestamp(5)
    assert_rows(
        job.read(), [(1, 2, *time_range), (2, 1, *time_range), (4, 1, None, None)]
    )


def test_late_likes_are_counted_separately(feed):
    first_batch = [make_like_event(1, 9, 0), make_like_event(1, None, 0)]
    late_event = make_like_event(1, 0, MINUTES_PER_WEEK + 1)
    job = feed(
        DailyLikes,
        "dated_edges",
        first_batch,
        [make_like_event(1, 0, MINUTES_PER_WEEK), late_event],
    )
    assert_rows(job.read(), [(LIKES, 1, make_timestamp(0).date(), 2, 1)])
    assert_rows(job.read_late(), [late_event])


def test_late_like_merges_two_sessions(feed):
    first_batch = [
        make_like_event(1, 0, 100),
        make_like_event(2, 58, 100),
        make_like_event(3, 88, 100),
        make_like_event(4, 500, 600),
    ]
    job = feed(
        LikeSessions,
        "dated_edges",
        first_batch,
        [
            make_like_event(5, 29, 9 * MINUTES_PER_WEEK),
            make_like_event(1, 0, 9 * MINUTES_PER_WEEK),
        ],
    )
    expected_sessions = [(0, 58, 3), (88, 88, 1), (500, 500, 1)]
    assert_rows(
        job.read(),
        [
            (1, make_timestamp(start), make_timestamp(end), like_count)
            for start, end, like_count in expected_sessions
        ],
    )


def test_property_lists_are_ordered_by_file_name_not_arrival_time(feed):
    email_prefix = "person_email_emailaddress"
    first_batch = [("person_0_0.csv", 2, "1|Ana"), ("person_0_0.csv", 3, "3|Cy")]
    first_batch += [
        (f"{email_prefix}_2_0.csv", n, line)
        for n, line in enumerate(["1|x", "1|b", "2|c"], 1)
    ]
    second_batch = [
        ("person_1_0.csv", 2, "2|Bo"),
        (f"{email_prefix}_10_0.csv", 2, "1|a"),
    ]
    job = feed(
        PersonMergeStream,
        "vertex_lines",
        first_batch,
        [*second_batch, (f"{email_prefix}_10_0.csv", 3, "1|")],
    )
    assert_rows(job.read().select("line"), [("1|Ana|a;b|",), ("2|Bo|c|",), ("3|Cy||",)])
    assert_rows(
        job.read_quarantine(), [(f"{email_prefix}_10_0.csv", "1|", "too_few_fields")]
    )


def test_each_shard_is_ingested_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    shard_batches = [
        {
            f"{TAGS}_0.csv": ["Post.id|Tag.id", "1|2", "1|2", "3"],
            f"{TAGS}_1.csv.tmp": ["8|9"],
        },
        {f"{TAGS}_[1].csv": ["4|"], f"{LIKES}.csv": ["5|6|d"]},
        {},
    ]
    for shards in shard_batches:
        job = EdgeIngest(spark, tmp_path / "job")
        job.run(watch_shards(spark, write_shards(source_dir, shards), EDGE_SHARDS))
    expected_edges = [(TAGS, "1", "2", None)] * 2 + [
        (TAGS, "4", None, None),
        (LIKES, "5", "6", "d"),
    ]
    assert_rows(job.read().drop("file_name"), expected_edges)
    assert_rows(job.read_quarantine(), [(f"{TAGS}_0.csv", "3", "wrong_width")])


def test_reversed_edges_are_readable_before_they_are_published(spark, tmp_path):
    job = ReverseIndexStream(spark, tmp_path / "job")
    expected_rows = []
    for shard_index, (line, reversed_line) in enumerate(
        [("1|9", "9|1"), ("2|10|", "10|2")]
    ):
        source_dir = write_shards(
            tmp_path / "inbox", {f"{TAGS}_{shard_index}.csv": [line]}
        )
        job.run(watch_shards(spark, source_dir, EDGE_SHARDS))
        expected_rows.append((TAGS, reversed_line))
        assert_rows(job.read(), expected_rows)
    index_dirs = {
        location.name: Path(location.mounted_path) for location in job.publish()
    }
    files = read_shards(index_dirs[TAGS]).values()
    assert len(index_dirs) == 22 and {lines[0] for lines in files} == {"Tag.id|Post.id"}
    assert [line for lines in files for line in lines[1:]] == ["10|2", "9|1"]


def test_batch_table_uses_tiered_compaction(spark, tmp_path):
    schema = "key string, n bigint"
    table = BatchTable(Location(spark, tmp_path), schema, sum_increments("n"), fan_in=2)
    batches = [[("a", 1), ("b", 1)], [("b", -1)], [("a", 2)], [("c", 5)], [("c", 1)]]
    for batch_id, changes in enumerate(batches):
        table.commit(make_df(spark, changes, schema), batch_id)
    table.commit(make_df(spark, [("c", 5)], schema), 3)
    assert_rows(table.read(), [("a", 3), ("c", 6)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def get_rows_scanned_by_stage(spark) -> dict[int, int]:
    """Return the number of rows each recent stage read from storage, keyed by stage ID."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        scala_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .take(100)
    )
    return {
        s.stageId(): s.inputRecords() for s in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize(
    ("job_type", "table", "row"),
    [
        (
            LikeSessions,
            "dated_edges",
            lambda n: (LIKES, n % 500, n, make_timestamp(n), make_timestamp(0)),
        ),
        (
            PersonMergeStream,
            "vertex_lines",
            lambda n: ("person_0_0.csv", n + 2, str(n)),
        ),
    ],
    ids=["sessions", "merge"],
)
def test_small_late_batch_avoids_full_history_scan(
    spark, tmp_path, job_type, table, row
):
    source_dir = write_shards(tmp_path / "inbox", {})
    history_size = 200_000
    for file_name, row_ids in {"history": range(1, history_size), "late": [0]}.items():
        parquet.write_table(
            arrow_table(map(row, row_ids), SCHEMAS[table]), source_dir / file_name
        )
        last_stage_id = max(get_rows_scanned_by_stage(spark), default=0)
        job_type(spark, tmp_path / "job", 2).run(
            watch_table(spark, source_dir, SCHEMAS[table])
        )
    rows_scanned = sum(
        row_count
        for stage_id, row_count in get_rows_scanned_by_stage(spark).items()
        if stage_id > last_stage_id
    )
    assert 0 < rows_scanned < history_size / 4
