"""Top-k recommendations with a popularity fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from edgeloom.operators.numbering import number_rows
from edgeloom.operators.pairs import join_top_ranked
from edgeloom.operators.ranking import top_k
from edgeloom.runtime.scratch import checkpoint, checkpoint_with_metric

_PAIR_KEYS = ["person_id", "item_id"]


def recommend_top_k(
    scored: DataFrame, excluded: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items for each person in ``excluded``.

    ``excluded`` has the person-item pairs that must not be recommended, and ``scored`` has other
    pairs with non-negative scores. Lists shorter than ``k`` are backfilled with the top items from
    ``popularity``, which should be checkpointed. Backfilled items get negative scores. The result
    has ``person_id``, ``rank_no``, ``item_id`` and ``score``.
    """
    sort_order = [desc("score"), "item_id"]
    top_items = checkpoint(
        top_k(scored.select(*_PAIR_KEYS, "score"), ["person_id"], sort_order, k)
    )
    incomplete = excluded.groupBy("person_id").agg((count("*") + k).alias("wanted"))
    incomplete = incomplete.join(
        top_items.filter(col("rank_no") == k), "person_id", "left_anti"
    )
    incomplete, max_candidates = checkpoint_with_metric(incomplete, F.max("wanted"))
    if max_candidates:
        items = popularity.select("item_id", (-col("popularity")).alias("obscurity"))
        ranked = number_rows(items, [], ["obscurity", "item_id"], "seat_no")
        candidates = join_top_ranked(
            incomplete, ranked.filter(col("seat_no") <= max_candidates)
        )
        fallback_items = candidates.join(excluded, _PAIR_KEYS, "left_anti").select(
            *_PAIR_KEYS, -col("seat_no")
        )
        merged = top_items.drop("rank_no").union(fallback_items).groupBy(*_PAIR_KEYS)
        top_items = top_k(
            merged.agg(F.max("score").alias("score")), ["person_id"], sort_order, k
        )
    return top_items.select("person_id", "rank_no", "item_id", "score")
