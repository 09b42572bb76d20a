"""Streaming jobs over the daily loads of dated edges and friendships.

None of them uses a watermark, because rows must be counted no matter how late they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, struct

from edgeloom.catalog import LIKES
from edgeloom.graph.views import friend_rows
from edgeloom.operators.edges import drop_null_ends
from edgeloom.sources.tables import SCHEMAS
from edgeloom.streaming.batch_table import BatchTable, sum_increments
from edgeloom.streaming.job import StreamJob, group_across_batches


class DistinctEdges(StreamJob):
    """Deduplicates likes and memberships, keeping the record from each edge's first load.

    All rows of a load must arrive in the same batch. Moving its folder into place ensures this.
    """

    def run(self, dated_edges: DataFrame) -> None:
        grouped, is_new = group_across_batches(
            drop_null_ends(dated_edges), "relation", "src", "dst"
        )
        earliest = F.min(struct("loaded_at", col("created_at").isNull(), "created_at"))
        deduplicated = grouped.agg(
            earliest["created_at"].alias("created_at"),
            earliest["loaded_at"].alias("loaded_at"),
            is_new.alias("is_new"),
        )
        new_edges = deduplicated.filter("is_new").drop("is_new")
        self._drain(edges=self._for_each_batch(new_edges, self._table().commit))

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> BatchTable:
        return BatchTable(self.root / "edges", SCHEMAS["dated_edges"])


class FriendCounts(StreamJob):
    """Maintains each person's distinct ``friends`` count and first and last friendship timestamps.

    State is keyed by friendship rather than held as a set per person, so high-degree vertices do
    not cause task skew.
    """

    def run(self, knows_edges: DataFrame) -> None:
        grouped, is_new = group_across_batches(
            friend_rows(knows_edges), "person_a", "person_b"
        )
        changes = grouped.agg(
            is_new.cast("bigint").alias("friends"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        person_changes = changes.withColumn(
            "person_id", explode(array("person_a", "person_b"))
        )
        self._drain(counts=self._for_each_batch(person_changes, self._add))

    def read(self) -> DataFrame:
        return self._table().read()

    def _add(self, person_changes: DataFrame, batch_id: int) -> None:
        self._table().commit(self._per_person(person_changes), batch_id)

    def _table(self) -> BatchTable:
        schema = "person_id bigint, friends bigint, first_at timestamp_ntz, last_at timestamp_ntz"
        return BatchTable(self.root / "counts", schema, self._per_person)

    @staticmethod
    def _per_person(changes: DataFrame) -> DataFrame:
        return changes.groupBy("person_id").agg(
            F.sum("friends").alias("friends"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )


class DailyLikes(StreamJob):
    """Counts ``likes`` and ``late_likes`` per message and day, and stores late rows separately.

    Counts are additive, so each batch commits its own increments and the stream is stateless.
    """

    LATE_AFTER = timedelta(hours=168)
    _SCHEMA = "relation string, message_id bigint, like_date date, likes bigint, late_likes bigint"

    def run(self, dated_edges: DataFrame) -> None:
        valid_likes = dated_edges.filter(col("relation").isin(*LIKES)).dropna()
        self._drain(
            counts=self._for_each_batch(valid_likes, self._add),
            late=self._append_to("late", valid_likes.filter(self._is_late())),
        )

    def read(self) -> DataFrame:
        return self._table().read()

    def read_late(self) -> DataFrame:
        return self._read_appended("late", SCHEMAS["dated_edges"])

    def _is_late(self) -> Column:
        return col("loaded_at") - col("created_at") > self.LATE_AFTER

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        like_date = col("created_at").cast("date").alias("like_date")
        counts = batch.groupBy(
            "relation", col("dst").alias("message_id"), like_date
        ).agg(
            count_if(~self._is_late()).alias("likes"),
            count_if(self._is_late()).alias("late_likes"),
        )
        self._table().commit(counts, batch_id)

    def _table(self) -> BatchTable:
        return BatchTable(
            self.root / "counts", self._SCHEMA, sum_increments("likes", "late_likes")
        )
