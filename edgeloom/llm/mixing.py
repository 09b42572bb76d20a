"""Mix data sources to target weights using hierarchical token budgets.

A token budget is allocated top-down through a tree, such as domain, language, source. Each node
splits its budget by its children's weights, and any amount above a child's capacity is
redistributed to its siblings. Only the amount above their combined capacity goes to the parent's
siblings. Each leaf then samples its documents epoch by epoch, in a seeded order, until its budget
is met.

Only DataFrame functions are used. Budgets and cutoffs are computed from ids and token counts, so
the texts are only filtered and replicated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    size,
    try_divide,
    when,
    xxhash64,
)

from edgeloom.functions.constants import lookup_by_name
from edgeloom.llm.columns import pack, positions, unpack, words
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import store

UNKNOWN = "unknown"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Level:
    """One level of the tree, with a node per value of ``column``. Nulls map to ``UNKNOWN``.

    If ``groups`` is set, each value maps to its group instead, or to ``UNKNOWN`` if unlisted.
    ``weights`` are relative among siblings. They are looked up by node path, such as ``web/en``,
    then by node name, falling back to ``default_weight``. A weight of 0 excludes the node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= w < math.inf for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def node(self) -> Column:
        name = col(self.column).cast("string")
        if self.groups is not None:
            value_to_group = {
                value: group
                for group, values in self.groups.items()
                for value in values
            }
            name = lookup_by_name(name, value_to_group, "string")
        return coalesce(name, lit(UNKNOWN))

    def weight(self, path: Column) -> Column:
        lookup_keys = array_join(path, "/"), element_at(path, -1)
        configured_weights = (
            lookup_by_name(key, self.weights, "double") for key in lookup_keys
        )
        return coalesce(*configured_weights, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration: the tree levels, from the top down, and the token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if min(self.total_tokens or 0, self.corpus_share) < 0:
            raise ValueError("the budget must not be negative")

    def path(self) -> Column:
        return array(*(level.node() for level in self.levels))


@dataclass(frozen=True)
class Mixture:
    """The sampled ``documents`` with their ``epoch``, and the per-leaf ``budgets``.

    ``budgets`` has each leaf's ``path``, available ``n_docs`` and ``n_tokens``, and ``budget``.
    """

    documents: DataFrame
    budgets: DataFrame


def mix_sources(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> Mixture:
    """Sample documents to match the weights in ``recipe``. ``n_tokens`` defaults to the word count.

    A document appears once per zero-based ``epoch`` in which it is sampled. Documents are never
    truncated, so a leaf may exceed its budget by less than the size of its last document. Null or
    negative token counts are treated as 0: such documents, like null and empty texts, use no budget
    and appear in every full epoch. Rows in a leaf with the same id, including a null id, are
    included or excluded together. Empty input produces empty output.
    """
    n_tokens = size(words("text")) if n_tokens is None else n_tokens
    keys = {"path": recipe.path(), "doc_id": col("doc_id").cast("bigint")}
    packed = pack(docs, keys | {"n_tokens": greatest(n_tokens.cast("bigint"), lit(0))})
    doc_sizes = store(packed.select(*keys, "n_tokens"))
    totals = count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    budgets = store(
        allocate_budgets(store(doc_sizes.groupBy("path").agg(*totals)), recipe)
    )

    leaves = budgets.filter(col("budget") > 0).select(
        "path",
        "n_docs",
        expr("budget div n_tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("n_tokens")).alias("rest"),
    )
    sort_key = xxhash64(lit(recipe.seed), "full_epochs", "doc_id")
    cutoffs = _final_epoch_cutoffs(doc_sizes, leaves.filter(col("rest") > 0), sort_key)
    sampling_plan = leaves.select("path", "full_epochs").join(cutoffs, "path", "left")

    n_epochs = col("full_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    docs_with_plan = lookup_join(pack(docs, keys), sampling_plan, "path", "inner")
    return Mixture(
        unpack(docs_with_plan, {"epoch": explode(positions(n_epochs))}), budgets
    )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` column computed from each leaf's ``path`` and ``n_tokens``.

    The budgets sum exactly to the recipe's budget, or to the leaves' total capacity if smaller.
    """
    prefixes = [F.slice("path", 1, depth) for depth in range(len(recipe.levels) + 1)]
    weights = [
        level.weight(path)
        for level, path in zip(recipe.levels, prefixes[1:], strict=True)
    ]
    is_included = array_min(array(*weights)) > 0
    capacity = F.sum(
        when(is_included, col("n_tokens") * recipe.max_epochs).otherwise(0)
    )
    target_tokens = floor(F.sum("n_tokens") * recipe.corpus_share)
    if recipe.total_tokens is not None:
        target_tokens = lit(recipe.total_tokens)

    root = leaves.groupBy(prefixes[0].alias("path"))
    budgets = root.agg(least(target_tokens, capacity).alias("budget"))
    for level, parent_path, node_path in zip(
        recipe.levels, prefixes, prefixes[1:], strict=False
    ):
        nodes = leaves.groupBy(node_path.alias("path")).agg(capacity.alias("supply"))
        children = nodes.filter(col("supply") > 0).withColumns(
            {"parent": parent_path, "weight": level.weight(col("path"))}
        )
        budgets = _split_parent_budgets(
            children.join(budgets.toDF("parent", "budget"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _split_parent_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capped at each child's capacity (``supply``).

    Uses water-filling: children saturate in order of their capacity-to-weight ratio. A child is
    saturated if the budget covers all earlier children at full capacity, plus this child and all
    later ones at this child's ratio.
    """
    budget = col("budget")
    capacity = col("supply")
    weight = col("weight")
    parent_window = Window.partitionBy("parent")
    ratio = capacity / weight
    prefix_window = parent_window.orderBy(ratio, "path").rowsBetween(*_CUMULATIVE_FRAME)
    suffix_window = parent_window.orderBy(ratio.desc(), desc("path")).rowsBetween(
        *_CUMULATIVE_FRAME
    )
    required_budget = (
        F.sum(capacity).over(prefix_window)
        - capacity
        + ratio * F.sum(weight).over(suffix_window)
    )
    flagged = children.withColumn("drained", required_budget <= budget)

    is_saturated = col("drained")
    remaining = budget - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        parent_window
    )
    share = try_divide(
        remaining * weight, F.sum(when(~is_saturated, weight)).over(parent_window)
    )
    shares = flagged.withColumn(
        "share", when(is_saturated, capacity).otherwise(least(share, capacity))
    )

    # Allocate the tokens left over after rounding down using the largest remainder method.
    floor_share = floor("share")
    rank = row_number().over(
        parent_window.orderBy(
            floor_share >= capacity, floor_share - col("share"), "path"
        )
    )
    extra_token = (rank <= budget - F.sum(floor_share).over(parent_window)).cast(
        "bigint"
    )
    return shares.select("path", (floor_share + extra_token).alias("budget"))


def _final_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, sort_key: Column
) -> DataFrame:
    """Find the sort key (``last_turn``) at which each leaf's final epoch reaches ``rest`` tokens.

    The sort keys of n documents are split into about sqrt(n) range buckets. Running totals over the
    buckets locate the one containing the cutoff, and only that bucket is sorted. This avoids
    processing an entire leaf in a single task.
    """
    bucket_bits = greatest(ceil(log2("n_docs") / 2), lit(1)).cast("int")
    bucketed = lookup_join(doc_sizes, leaves, "path", "inner").withColumns(
        {
            "turn": sort_key,
            "stretch": call_function("shiftright", sort_key, 64 - bucket_bits),
        }
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("path", "rest", order_col).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        window = (
            Window.partitionBy("path")
            .orderBy(order_col)
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        remaining = col("rest") - F.sum("n_tokens").over(window) + col("n_tokens")
        cutoffs = totals.withColumn("rest", remaining).filter(
            col("rest").between(1, col("n_tokens"))
        )
        return cutoffs.select("path", order_col, "rest")

    cutoff_buckets = find_cutoff(bucketed, "stretch")
    candidates = lookup_join(
        bucketed.drop("rest"), cutoff_buckets, ["path", "stretch"], "inner"
    )
    return find_cutoff(candidates, "turn").select(
        "path", col("turn").alias("last_turn")
    )
