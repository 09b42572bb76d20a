"""Approximate statistics from fixed-size samples and sketches, without shuffling the edges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    rand,
    sequence,
    when,
    xxhash64,
)

from edgeloom.functions.constants import lookup_by_name
from edgeloom.functions.fields import first_field
from edgeloom.operators.edges import drop_null_ends
from edgeloom.operators.index_lines import IndexKind, check_indexable, build_index_lines
from edgeloom.sinks.quarantine import filter_accepted
from edgeloom.sources.edges import edge_lines, parse_well_formed_edges

_FAILURE_PROBABILITY = 1e-7
_SEED = 41


def estimate_index_split_points(
    lines: DataFrame,
    kind: IndexKind = IndexKind.REVERSE,
    num_files: int = 16,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate the keys that split each relation's index into ``num_files`` roughly equal ranges.

    The keys are quantiles of a sample sized with the Dvoretzky-Kiefer-Wolfowitz inequality to keep
    the error within ``rank_error``. Relations smaller than the sample size are used in full.
    """
    edges = filter_accepted(check_indexable(edge_lines(lines, kind.relations()), kind))
    entries = build_index_lines(edges, kind)
    relation_sizes = dict(entries.groupBy("relation").count().collect())
    relation_size = lookup_by_name(col("relation"), relation_sizes, "bigint")
    sample_size = math.log(2 / _FAILURE_PROBABILITY) / (2 * rank_error**2)
    sample = entries.filter(rand(_SEED) * relation_size < sample_size)

    key_counts = sample.groupBy(
        "relation", first_field(col("line")).alias("split_key")
    ).count()
    relation_window = Window.partitionBy("relation")
    ranked = key_counts.withColumns(
        {
            "up_to": F.sum("count").over(relation_window.orderBy("split_key")),
            "sampled": F.sum("count").over(relation_window),
        }
    )
    first_split = expr(f"int((up_to - count) * {num_files} div sampled + 1)")
    last_split = expr(f"int(least(up_to * {num_files} div sampled, {num_files - 1}))")
    return ranked.filter(first_split <= last_split).select(
        "relation",
        explode(sequence(first_split, last_split)).alias("split_no"),
        "split_key",
        relation_size.alias("edges"),
    )


def build_shard_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of ids and an ``edges`` count per shard and side."""
    shard_keys = ["relation", "file_name"]
    # Hash the ids first, because the sketch ignores empty strings.
    sketches = [hll_sketch_agg(xxhash64(s), precision).alias(s) for s in ("src", "dst")]
    summaries = (
        parse_well_formed_edges(lines)
        .groupBy(*shard_keys)
        .agg(count("*").alias("edges"), *sketches)
    )
    return summaries.unpivot([*shard_keys, "edges"], ["src", "dst"], "side", "sketch")


def estimate_distinct_endpoints(sketches: DataFrame) -> DataFrame:
    """Merge ``build_shard_sketches`` rows into per-relation edge, source and target counts."""
    is_source = col("side") == "src"
    src_sketch, dst_sketch = (
        when(is_side, col("sketch")) for is_side in (is_source, ~is_source)
    )
    return sketches.groupBy("relation").agg(
        F.sum(when(is_source, col("edges"))).alias("edges"),
        hll_sketch_estimate(hll_union_agg(src_sketch)).alias("sources"),
        hll_sketch_estimate(hll_union_agg(dst_sketch)).alias("targets"),
    )


def find_heavy_hitter_targets(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the targets that account for at least ``min_share`` of their relation's rows.

    Targets below half that share are never returned. A frequent-items sketch per relation estimates
    the shares in one pass to within a quarter of ``min_share``, regardless of row order.
    """
    max_reported = math.ceil(2 / min_share)
    max_tracked = math.ceil(30 / min_share)
    top_targets = (
        drop_null_ends(edges)
        .groupBy("relation")
        .agg(
            count("*").alias("relation_edges"),
            expr(f"approx_top_k(dst, {max_reported}, {max_tracked})").alias("heaviest"),
        )
    )
    counts = top_targets.select(
        "relation", inline("heaviest").alias("vertex_id", "edges"), "relation_edges"
    )
    return counts.filter(col("edges") >= 0.75 * min_share * col("relation_edges"))
