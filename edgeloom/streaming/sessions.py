"""Incremental sessionization of likes that handles arbitrarily late events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    count_if,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from edgeloom.functions.values import utc_time
from edgeloom.graph.views import likes
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import checkpoint
from edgeloom.streaming.batch_table import BatchTable, sum_increments
from edgeloom.streaming.job import StreamJob, group_across_batches

GAP = timedelta(minutes=30)
_SCHEMA = (
    "person_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, likes bigint, "
    "day int, present bigint"
)
# Sessions are clustered by their end day. Those longer than a day use this sentinel instead.
_LONG_SESSION_SLOT = -(2**31)


class LikeSessions(StreamJob):
    """Groups each person's distinct likes into sessions that end after ``GAP`` of inactivity.

    Each batch retracts the sessions its likes may affect and commits the merged result, so a late
    like can extend or merge sessions. Likes are pre-aggregated into time slots of length ``GAP``,
    which cannot contain a session boundary, so elapsed time bounds the row count of even the most
    active person. A batch reads only the sessions near the days of its own likes.
    """

    def run(self, dated_edges: DataFrame) -> None:
        valid_likes = likes(dated_edges).dropna()
        grouped, is_new = group_across_batches(valid_likes, *valid_likes.columns)
        new_likes = grouped.agg(is_new.alias("is_new")).filter("is_new")
        self._drain(sessions=self._for_each_batch(new_likes, self._add))

    def read(self) -> DataFrame:
        return self._table().read().drop("day", "present")

    def _table(self) -> BatchTable:
        return BatchTable(
            self.root / "sessions",
            _SCHEMA,
            sum_increments("present"),
            clustered_by="day",
        )

    def _add(self, new_likes: DataFrame, batch_id: int) -> None:
        table = self._table()
        slots = checkpoint(_affected_slots(new_likes))
        time_bounds = slots.groupBy("person_id").agg(
            (F.min("started_at") - GAP).alias("after"),
            (F.max("ended_at") + GAP).alias("before"),
        )

        day_range = sequence(
            _epoch_day(col("started_at") - GAP), _epoch_day(col("ended_at") + GAP) + 1
        )
        days = slots.select(explode(array_append(day_range, _LONG_SESSION_SLOT)))

        def filter_affected(sessions: DataFrame) -> DataFrame:
            candidates = lookup_join(
                sessions.filter(table.matching(days)), time_bounds, "person_id", "inner"
            )
            overlaps = (col("ended_at") > col("after")) & (
                col("started_at") < col("before")
            )
            return candidates.filter(overlaps).drop("after", "before")

        affected = table.read(batch_id, filter_affected).drop("day", "present")
        merged = _merge_close_spans(affected.unionByName(slots)).withColumn(
            "present", lit(1)
        )
        changes = merged.unionByName(affected.withColumn("present", lit(-1)))
        is_long = col("ended_at") - col("started_at") > timedelta(days=1)
        day = when(is_long, _LONG_SESSION_SLOT).otherwise(_epoch_day(col("ended_at")))
        table.commit(
            sum_increments("present")(changes.withColumn("day", day)), batch_id
        )


def _epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def _affected_slots(new_likes: DataFrame) -> DataFrame:
    slot = call_function("div", col("liked_at") - utc_time(datetime.min), lit(GAP))
    spans = new_likes.select("liker_id", slot, "liked_at", "liked_at", lit(1))
    return _aggregate_spans(
        spans.toDF("person_id", "part", "started_at", "ended_at", "likes")
    )


def _merge_close_spans(spans: DataFrame) -> DataFrame:
    person_window = Window.partitionBy("person_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("started_at") - previous_end >= GAP)
    return _aggregate_spans(
        flagged.withColumn("part", count_if("opens").over(person_window))
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    aggregated = spans.groupBy("person_id", "part").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("likes").alias("likes"),
    )
    return aggregated.drop("part")
