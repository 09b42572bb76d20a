"""Connected components over integer node ids, for graphs made up mostly of small clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack, when

from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import IterationStore


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``label``.

    The smallest node itself is omitted. ``edges_df`` must have two non-null columns. Large-star
    and small-star steps alternate, linking each node's larger and then smaller neighbours to the
    minimum of its neighbourhood, until every component is a star. The edge count never grows, and
    a path converges in a logarithmic number of iterations (Kiveris et al., "Connected components
    in MapReduce and beyond", 2014).
    """
    node = col("node")
    label = col("label")
    state = IterationStore()
    ends = greatest(*edges_df.columns).alias("node"), least(*edges_df.columns).alias(
        "label"
    )
    edges, _ = state.store(edges_df.select(*ends).filter(node != label))
    while True:
        # A node is active (not converged) if it has multiple labels, or has one and is also
        # another node's label.
        pairs = edges.select(
            stack(lit(2), node, label, label, label).alias("node", "label")
        )
        bounds = pairs.groupBy("node").agg(
            F.min(label).alias("least"), F.max(label).alias("most")
        )
        active, n_active = state.store(
            bounds.filter(col("least") < col("most")).drop("most")
        )
        if not n_active:
            labels, _ = state.store(edges.distinct())
            state.release(edges, active)
            return labels

        large_star = lookup_join(edges, active.toDF("label", "least"), "label")
        large_star, _ = state.store(
            large_star.select(node, coalesce("least", label).alias("label"))
        )
        bounds = large_star.groupBy("node").agg(
            F.min(label).alias("least"), F.max(label).alias("most")
        )
        with_bounds = lookup_join(
            large_star, bounds.filter(col("least") < col("most")), "node"
        )
        needs_relink = label > col("least")
        small_star = with_bounds.select(
            when(needs_relink, label).otherwise(node).alias("node"),
            coalesce("least", label).alias("label"),
        )
        previous_edges, (edges, _) = edges, state.store(small_star.distinct())
        state.release(previous_edges, active, large_star)
