"""Approximate k-hop reach in the friendship graph, without materializing person pairs."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    pmod,
    xxhash64,
)

from edgeloom.functions.constants import constant
from edgeloom.graph.propagation import Graph
from edgeloom.graph.views import friend_arcs
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.sketches import shuffle_sketches
from edgeloom.runtime.session import compute_task_count

_WORD_BITS = 64
# Number of sketch registers that count as one row when sizing tasks.
_REGISTERS_PER_ROW = 128


def approx_hop_reach(knows_edges: DataFrame, precision: int = 10) -> DataFrame:
    """Return each person's exact friend count and estimated reach within two and three hops.

    The counts are in ``friends``, ``within_two`` and ``within_three``. Each vertex holds a
    HyperLogLog sketch of ``2**precision`` registers and merges its neighbours' sketches once per
    hop (Boldi et al., 2011). The default precision gives a relative error of about 3%.
    """
    merged_sketch = hll_union_agg("ball").alias("ball")
    reach = hll_sketch_estimate("ball") - 1
    with Graph(friend_arcs(knows_edges), with_loops=True) as graph:
        neighbours = graph.send(graph.degrees.select("id")).groupBy("id")
        one_hop = neighbours.agg(hll_sketch_agg("src", precision).alias("ball"))
        two_hops, _ = graph.settle(graph.send(one_hop).groupBy("id").agg(merged_sketch))
        three_hops = (
            _propagate_dense_sketches(graph, two_hops, precision)
            .groupBy("id")
            .agg(merged_sketch)
        )
        three_hops, _ = graph.settle(three_hops.select("id", reach.alias("three")))
    reach_counts = graph.degrees.join(two_hops.select("id", reach.alias("two")), "id")
    return reach_counts.join(three_hops, "id").select(
        col("id").alias("person_id"),
        col("degree").alias("friends"),
        greatest("degree", "two").alias("within_two"),
        greatest("degree", "two", "three").alias("within_three"),
    )


def _propagate_dense_sketches(
    graph: Graph, sketches: DataFrame, precision: int
) -> DataFrame:
    """Send each ``ball`` sketch to every neighbour ``id``, partitioned for in-memory merging.

    Map-side aggregation would sort a kilobyte per arc and spill to disk. Vertices with too many
    neighbours for one task are salted across several.
    """
    spark = sketches.sparkSession
    message_count = graph.arc_count + graph.source_count
    num_tasks = compute_task_count(
        spark, message_count * max(2**precision // _REGISTERS_PER_ROW, 1)
    )
    num_salts = ceil(col("degree") * num_tasks / max(message_count, 1)).alias("lanes")
    hubs = broadcast(graph.degrees.select("id", num_salts).filter("lanes > 1"))
    salt = coalesce(pmod(xxhash64("src"), "lanes"), lit(0))
    partition_id = (pmod(xxhash64("id"), num_tasks) + salt) % num_tasks
    return shuffle_sketches(
        graph.send(sketches).join(hubs, "id", "left"), "ball", partition_id, num_tasks
    )


def approx_hop_plot(
    knows_edges: DataFrame, max_hops: int = 10, relative_error: float = 0.03
) -> DataFrame:
    """Estimate the ordered person ``pairs`` within each number of ``hops`` up to ``max_hops``.

    Runs a multi-source BFS with one bit per source. Sources are sampled from strata of similar
    neighbourhood size and weighted by stratum, so a small group with high reach is not missed.
    At least ``1 / relative_error**2`` sources are used, which bounds the standard error as long
    as reach varies by less than its mean within a stratum. The one-hop count is always exact, and
    all counts are exact when every person is a source.
    """
    with Graph(friend_arcs(knows_edges), with_loops=True) as graph:
        pair_counts = [graph.arc_count]
        if graph.arc_count:
            state, weights = _init_bfs_sources(graph, relative_error**-2 / _WORD_BITS)
            merged_words = [bit_or(word).alias(word) for word in weights]
            weighted_reach = F.sum(
                reduce(add, (bit_count(w) * weight for w, weight in weights.items()))
            )
            totals = [0.0]
            for _ in range(max_hops):
                state, total = graph.settle(
                    graph.send(state).groupBy("id").agg(*merged_words), weighted_reach
                )
                if math.isclose(total, totals[-1], rel_tol=1e-12):
                    break
                totals.append(total)
            pair_counts += [
                max(round(total) - graph.source_count, pair_counts[0])
                for total in totals[2:]
            ]
    counts_by_hop = constant(
        pair_counts + pair_counts[-1:] * (max_hops - len(pair_counts)), "array<bigint>"
    )
    hop_range = knows_edges.sparkSession.range(max_hops, numPartitions=1)
    hops = (col("id") + 1).cast("int")
    return hop_range.select(
        hops.alias("hops"), element_at(counts_by_hop, hops).alias("pairs")
    )


def _init_bfs_sources(
    graph: Graph, target_words: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return sampled BFS sources, each with one bit set, and each bitset word's sampling weight."""
    walk_counts = (
        graph.send(graph.degrees).groupBy("id").agg(F.sum("degree").alias("walks"))
    )
    vertices, total_walks = graph.settle(
        walk_counts.withColumn("stratum", floor(log2("walks"))),
        F.sum(col("walks").cast("double")),
    )
    # There are at most 63 strata, one for each power of two.
    strata = vertices.groupBy("stratum").agg(
        count("*"), F.sum(col("walks") / total_walks)
    )

    word_exprs, source_filters, weights = [], [], {}
    for stratum, size, walk_share in sorted(strata.collect()):
        allocated_words = math.ceil(
            target_words * (size / graph.source_count + walk_share) / 2
        )
        sample_size = min(size, allocated_words * _WORD_BITS)
        for first_rank in range(1, sample_size + 1, _WORD_BITS):
            name = f"word_{len(weights)}"
            weights[name] = size / sample_size
            in_word = f"stratum = {stratum} AND rank_no - {first_rank} BETWEEN 0 AND {_WORD_BITS - 1}"
            word_exprs.append(
                f"if({in_word}, shiftleft(1L, int(rank_no - {first_rank})), 0L) AS {name}"
            )
        source_filters.append(f"stratum = {stratum} AND rank_no <= {sample_size}")
    hashed = vertices.select("id", "stratum", xxhash64("id").alias("draw"))
    ranked = number_rows(hashed, ["stratum"], ["draw"], "rank_no", graph.source_count)
    return (
        ranked.filter(" OR ".join(source_filters)).selectExpr("id", *word_exprs),
        weights,
    )
