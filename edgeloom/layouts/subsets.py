"""Graph subsets for staged or trial loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, pmod, xxhash64

from edgeloom.functions.values import utc_time
from edgeloom.graph.views import friendships
from edgeloom.operators.edges import drop_null_ends, orient_edges, symmetrize_edges
from edgeloom.operators.joins import skew_join
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.properties import collect_property
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_metric
from edgeloom.sinks.tables import write_table

_HASH_RANGE = 2**53


def split_snapshot(
    edges: DataFrame, cutoff: datetime, output_path: PathLike
) -> DataFrame:
    """Split dated and friendship rows of ``load_edges`` into a bulk snapshot and a replay log.

    Edges are deduplicated, keeping the earliest timestamp. Those at or after ``cutoff`` go to
    ``<output_path>/log``, whose files are ordered by a contiguous ``replay_no``. All others go to
    ``<output_path>/snapshot``. Returns the union of both tables, read back from storage.
    """
    output_path = Location(edges.sparkSession, output_path)
    oriented = orient_edges(drop_null_ends(edges), col("stored_in") == "knows_edges")
    by_edge = oriented.groupBy("relation", "src", "dst")
    earliest = by_edge.agg(F.min("created_at").alias("created_at"))
    is_log_row = coalesce(col("created_at") >= utc_time(cutoff), lit(False))
    earliest, log_count = checkpoint_with_metric(earliest, count_if(is_log_row))

    snapshot = write_table(
        earliest.filter(~is_log_row), output_path / "snapshot", ["relation"]
    )
    replay_order = ["created_at", "relation", "src", "dst"]
    log = number_rows(
        earliest.filter(is_log_row), [], replay_order, "replay_no", log_count
    )
    return write_table(log, output_path / "log").unionByName(
        snapshot, allowMissingColumns=True
    )


def sample_subgraph(
    persons: DataFrame,
    knows_edges: DataFrame,
    output_path: PathLike,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Sample a ``fraction`` of persons and write their induced subgraph under ``output_path``.

    Sampling uses a hash of the id, so it is independent of row order, a larger fraction gives a
    superset, and most friendships are filtered out before any shuffle. Returns each sampled
    ``person_id`` with their ``friend_ids`` within the sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1: {fraction}")
    output_path = Location(persons.sparkSession, output_path)

    def is_sampled(id_col: str) -> Column:
        return pmod(xxhash64(lit(seed), id_col), _HASH_RANGE) < int(
            fraction * _HASH_RANGE
        )

    sampled_persons = write_table(
        persons.filter(is_sampled("person_id")), output_path / "persons"
    )
    sampled_ids = sampled_persons.select("person_id").distinct()
    induced_edges = friendships(
        knows_edges.filter(is_sampled("src") & is_sampled("dst"))
    )
    for side in ("person_b", "person_a"):
        induced_edges = skew_join(
            induced_edges, sampled_ids.toDF(side), side, "left_semi"
        )
    arcs = symmetrize_edges(
        write_table(induced_edges, output_path / "friendships"), "person_a", "person_b"
    )
    friend_lists = collect_property(
        arcs.toDF("person_id", "friend_id"), ["person_id"], "friend_id"
    )
    return sampled_ids.join(friend_lists, "person_id", "left").select(
        "person_id", coalesce("vals", array()).alias("friend_ids")
    )
