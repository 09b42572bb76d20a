"""Per-person cohesion metrics: triangle counts, clustering coefficients and core numbers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from edgeloom.graph.blocks import (
    KEPT,
    Block,
    BlockGraph,
    Parcel,
    offsets,
    pack,
    spans,
    unpack,
)
from edgeloom.graph.contraction import bridge_chains
from edgeloom.graph.views import friend_arcs, friendships
from edgeloom.operators.edges import symmetrize_edges
from edgeloom.operators.joins import skew_join
from edgeloom.runtime.scratch import IterationStore, checkpoint, store

_STEPS_PER_PASS = 8


def clustering_coefficients(knows_edges: DataFrame) -> DataFrame:
    """Compute each person's degree (``friends``), ``triangles`` and local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint. This bounds adjacency lists by
    sqrt(2 * edge count), keeps those of hubs especially short, and finds each triangle only once.
    """
    edges = checkpoint(friendships(knows_edges).toDF("src", "dst"))
    by_person = symmetrize_edges(edges).groupBy(col("src").alias("person_id"))
    degrees = checkpoint(by_person.agg(count("*").alias("friends")))
    for side in ("src", "dst"):
        edges = skew_join(edges, degrees.toDF(side, f"{side}_friends"), side)
    src_is_lower = col("src_friends") <= col("dst_friends")
    lower = when(src_is_lower, col("src")).otherwise(col("dst")).alias("lower")
    higher = when(src_is_lower, col("dst")).otherwise(col("src"))
    adjacency = checkpoint(
        edges.groupBy(lower).agg(collect_list(higher).alias("above_lower"))
    )

    wedges = skew_join(
        adjacency.withColumn("middle", explode("above_lower")),
        adjacency.toDF("middle", "above_middle"),
        "middle",
    )
    top = explode(array_intersect("above_lower", "above_middle")).alias("top")
    triangle_vertices = wedges.select("lower", "middle", top).select(
        explode(array("lower", "middle", "top")).alias("person_id")
    )
    triangle_counts = triangle_vertices.groupBy("person_id").agg(
        count("*").alias("triangles")
    )
    degree = col("friends").cast("double")
    coefficient = when(degree > 1, 2 * col("triangles") / (degree * (degree - 1)))
    person_stats = degrees.join(triangle_counts, "person_id", "left").fillna(0)
    return person_stats.withColumn("coefficient", coefficient.otherwise(0.0))


def core_numbers(knows_edges: DataFrame) -> DataFrame:
    """Compute each person's degree (``friends``) and ``core_number`` by k-core decomposition.

    A vertex with two arcs left after recursive leaf pruning is in the 2-core, which resolves chains
    and trees of any length. Higher cores contain only junctions (more than two arcs). Each estimate
    starts at the degree and drops to the largest k such that k neighbours have an estimate of at
    least k, until convergence (Montresor et al., 2013). Only decreased estimates are sent, and only
    the vertices that depended on them are recomputed.
    """
    arcs = store(friend_arcs(knows_edges).withColumn("cost", lit(1)))
    contracted = bridge_chains(arcs)
    in_degrees = store(contracted.groupBy("dst").count())
    direct_arcs = contracted.filter(col("src") == col("via")).select("src", "dst")
    junctions = in_degrees.filter("count > 2").select("dst")
    for side in ("src", "dst"):
        direct_arcs = skew_join(direct_arcs, junctions.toDF(side), side, "left_semi")
    levels = _compute_core_levels(direct_arcs)

    stats = in_degrees.join(levels.toDF("dst", "level"), "dst", "left")
    core_number = greatest("level", when(col("count") >= 2, 2).otherwise(1))
    persons = (
        arcs.groupBy("dst").agg(count("*").alias("friends")).join(stats, "dst", "left")
    )
    return persons.select("dst", "friends", core_number).toDF(
        "person_id", "friends", "core_number"
    )


def _compute_core_levels(arcs: DataFrame) -> DataFrame:
    """Compute the core ``level`` of each ``id`` in the graph of ``arcs``."""
    iteration_store = IterationStore()
    is_state = col("sender") == KEPT
    with BlockGraph(arcs) as graph:
        # The square root of the arc count is an upper bound on any core number.
        step = partial(_update_core_levels, math.isqrt(graph.arc_count))
        parcels, pending = graph.no_parcels(), True
        while pending:
            prev_parcels = parcels
            for _ in range(_STEPS_PER_PASS):
                parcels = graph.step(step, parcels)
            parcels, pending = iteration_store.store(parcels, count_if(~is_state))
            iteration_store.release(prev_parcels)
        levels = store(
            graph.apply(_core_levels_to_table, parcels, "id bigint, level bigint")
        )
    iteration_store.release(parcels)
    return levels


def _update_core_levels(
    top: int, number: int, block: Block, parcels: list[Parcel]
) -> Iterator[Parcel]:
    """Apply halo updates and send the local levels that decreased. ``top`` is the upper bound."""
    state = [parcel for parcel in parcels if parcel.sender == KEPT]
    if not state:
        prev_levels = np.full(len(block.ids), top, np.min_scalar_type(top))
        halo = np.full(block.halo_starts[-1], top, prev_levels.dtype)
        levels = np.minimum(block.degrees, top).astype(prev_levels.dtype)
    elif len(parcels) == 1:
        yield state[0]._replace(payload=bytes(state[0].payload))
        return
    else:
        prev_levels, prev_halo = unpack(state[0].payload)
        levels = prev_levels.copy()
        halo = prev_halo.copy()
        for _, sender, _, payload in parcels:
            if sender != KEPT:
                indices, new_levels = unpack(payload)
                halo[block.halo_starts[sender] + indices] = new_levels
        changed_arcs = np.flatnonzero((halo != prev_halo)[block.friends])
        src = np.searchsorted(np.cumsum(block.degrees), changed_arcs, "right")
        dst = block.friends[changed_arcs]
        is_stale = np.zeros(len(levels), bool)
        is_stale[src[(halo[dst] < levels[src]) & (levels[src] <= prev_halo[dst])]] = (
            True
        )
        levels[is_stale] = _neighbour_h_index(block, halo, is_stale, levels[is_stale])

    yield Parcel(number, KEPT, 0, pack(levels, halo))
    has_decreased = levels != prev_levels
    for peer, border in block.borders():
        if len(indices := np.flatnonzero(has_decreased[border])):
            yield Parcel(
                peer, number, 0, pack(indices.astype(np.int32), levels[border[indices]])
            )


def _neighbour_h_index(
    block: Block, halo: np.ndarray, mask: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the h-index of neighbour levels for each vertex in ``mask``, capped at its limit."""
    degrees = block.degrees[mask]
    src = np.repeat(np.arange(len(degrees)), degrees)
    neighbour_levels = halo[block.friends[spans(offsets(block.degrees)[mask], degrees)]]
    levels_desc = (src << 32) - np.sort((src << 32) - neighbour_levels)
    meets_rank = levels_desc >= spans(np.ones_like(degrees), degrees)
    return np.minimum(np.bincount(src[meets_rank], minlength=len(degrees)), limits)


def _core_levels_to_table(number: int, block: Block, kept: pa.Table) -> pa.Table:
    levels, _ = unpack(kept["payload"][0].as_buffer())
    return pa.table({"id": block.ids, "level": levels.astype(np.int64)})
