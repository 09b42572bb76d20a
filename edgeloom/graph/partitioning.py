"""Balanced partitioning of the friendship graph across servers, keeping the edge cut small."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from edgeloom.functions.constants import constant
from edgeloom.graph.propagation import Graph, is_own
from edgeloom.graph.views import friend_arcs
from edgeloom.operators.joins import skew_join
from edgeloom.operators.numbering import number_rows
from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.tables import write_table

# Label propagation steps between label snapshots, from the finest level to the coarsest.
_LABEL_STEPS = (3, 2, 3)
# Larger gains share the highest priority, which bounds the rows collected per iteration.
_MAX_GAIN = 15
_PRIORITIES_PER_GAIN = 16
_REJECT_ALL_THRESHOLD = (_MAX_GAIN + 1) * _PRIORITIES_PER_GAIN


def balanced_partition(
    knows_edges: DataFrame,
    out: PathLike,
    num_servers: int = 16,
    slack_percent: int = 10,
    min_gain: float = 0.04,
) -> DataFrame:
    """Assign a ``server_no`` to each person with a friend, allowing ``slack_percent`` imbalance.

    Persons are sorted by community and split into equal ranges. Each iteration then moves them
    towards their friends, subject to server capacity (Ugander and Backstrom, 2013), until the
    relative increase in uncut edges is at most ``min_gain``.
    Writes the assignments to ``<out>/persons`` and each server's arcs to ``<out>/friendships``.
    """
    out = Location(knows_edges.sparkSession, out)
    with Graph(friend_arcs(knows_edges), with_loops=True) as graph:
        capacity = math.ceil(
            graph.source_count * (100 + slack_percent) / (100 * num_servers)
        )
        assignments, uncut_history = _partition_by_community(graph, num_servers), []
        while len(uncut_history) < 2 or uncut_history[-1] > uncut_history[-2] * (
            1 + min_gain
        ):
            moves, uncut = _propose_moves(
                graph, assignments, num_servers, seed=len(uncut_history)
            )
            assignments = _apply_feasible_moves(moves, num_servers, capacity)
            uncut_history.append(uncut)
    persons = write_table(assignments.toDF("person_id", "server_no"), out / "persons")
    arcs = skew_join(graph.arcs, persons.toDF("src", "server_no"), "src")
    write_table(arcs.hint("rebalance", "server_no"), out / "friendships", ["server_no"])
    return persons


def _partition_by_community(graph: Graph, num_servers: int) -> DataFrame:
    """Range-partition by coarse then finer labels, so communities split between subcommunities."""

    def vote_weight(degree: Column) -> Column:
        """Down-weight high-degree vertices so a hub's label does not take over every community."""
        return ceil(1000 * F.pow(degree, -0.25)).alias("say")

    weight = F.sum("say").alias("weight")
    best_label = F.min(struct(-col("weight"), "label"))["label"].alias("label")
    aggs = [best_label, vote_weight(F.sum("votes"))]

    def step(state: DataFrame) -> DataFrame:
        return graph.tally(graph.send(state), "label", weight).groupBy("id").agg(*aggs)

    labels = graph.degrees.select(
        "id", col("id").alias("label"), vote_weight(col("degree"))
    )
    vertices = graph.degrees.select("id")
    sort_cols = ["id"]
    for steps in _LABEL_STEPS:
        labels = graph.iterate(labels, step, steps)
        sort_cols.insert(0, f"label_{len(sort_cols)}")
        vertices = vertices.join(
            labels.drop("say").toDF("id", sort_cols[0]).hint("shuffle_hash"), "id"
        )
    vertices, num_vertices = graph.settle(vertices)
    numbered = number_rows(vertices, [], sort_cols, "place", num_vertices)
    server = expr(f"int((place - 1) * {num_servers} div {max(num_vertices, 1)})")
    return graph.settle(numbered.select("id", server.alias("server")))[0]


def _propose_moves(
    graph: Graph, assignments: DataFrame, num_servers: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each vertex's best ``target`` and move ``priority``, and the number of uncut arcs."""
    is_current = bool_or(is_own()).alias("is_home")
    votes = graph.tally(
        graph.send(assignments.toDF("id", "target")), "target", is_current
    )
    friend_count = col("votes") - col("is_home").cast("int")
    local_friend_count = max_by(friend_count, "is_home")
    candidates = votes.groupBy("id").agg(
        max_by("target", "is_home").alias("server"),
        max_by("target", friend_count * num_servers + col("target")).alias("target"),
        (F.max(friend_count) - local_friend_count).alias("gain"),
        local_friend_count.alias("at_home"),
    )
    # Skip a random quarter of the vertices per iteration, or two friends could swap indefinitely.
    bucket = pmod(xxhash64(lit(seed), "id"), _PRIORITIES_PER_GAIN)
    eligible = (col("gain") > 0) & (bucket >= _PRIORITIES_PER_GAIN // 4)
    priority = when(
        eligible, least("gain", lit(_MAX_GAIN)) * _PRIORITIES_PER_GAIN + bucket
    )
    moves, uncut = graph.settle(
        candidates.withColumn("priority", priority), F.sum("at_home")
    )
    return moves, uncut or 0


def _apply_feasible_moves(
    moves: DataFrame, num_servers: int, capacity: int
) -> DataFrame:
    """Return ``id`` and ``server`` after applying the moves that fit within ``capacity``.

    The number of servers bounds how many rows are collected to the driver.
    """
    counts = moves.groupBy("server", "target", "priority").agg(
        count("*").alias("persons")
    )
    thresholds = constant(
        _admission_thresholds(counts.collect(), num_servers, capacity),
        "array<array<int>>",
    )
    admitted = col("priority") >= thresholds[col("server")][col("target")]
    server = when(admitted, col("target")).otherwise(col("server"))
    return moves.select("id", server.alias("server"))


def _admission_thresholds(
    counts: Sequence[Row], num_servers: int, capacity: int
) -> list[list[int]]:
    """Return the minimum move priority per server pair that keeps every server within capacity.

    ``counts`` has the ``persons`` per ``server``, ``target`` and ``priority``, which is null when
    no move is proposed. All moves are accepted at first, then overloaded servers reject their
    lowest-priority incoming moves.
    """
    load = [0] * num_servers
    incoming: list[list[Row]] = [[] for _ in range(num_servers)]
    for group in sorted(
        counts, key=lambda group: (-(group.priority or 0), group.server)
    ):
        load[group.target if group.priority else group.server] += group.persons
        if group.priority:
            incoming[group.target].append(group)
    while max(load) > capacity:
        rejected = incoming[load.index(max(load))].pop()
        load[rejected.target] -= rejected.persons
        load[rejected.server] += rejected.persons

    thresholds = [[_REJECT_ALL_THRESHOLD] * num_servers for _ in range(num_servers)]
    for group in (group for accepted in incoming for group in accepted):
        thresholds[group.server][group.target] = group.priority
    return thresholds
