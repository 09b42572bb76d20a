"""Find persons with similar interests using a set similarity join with prefix filtering.

Tags in each set are sorted by ascending frequency. Sets with enough overlap must share several
prefix tags, so candidates are found by joining on signatures of those tags (Wang et al., 2012)
instead of comparing all pairs. Frequent tags sort last, so they do not inflate the candidate count.
Identical sets are deduplicated before the join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from edgeloom.functions.constants import constant
from edgeloom.operators.edges import select_relation_edges
from edgeloom.operators.joins import lookup_join, skew_join
from edgeloom.operators.pairs import tiled_join
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.scratch import checkpoint

# Signature ``length`` used to join two sets when the smaller has ``least`` to ``most`` tags.
# Longer signatures produce fewer false positives, but a large set would generate too many of them.
_SIGNATURE_SCHEMES = [
    {"least": 1, "most": 4, "length": 1},
    {"least": 5, "most": 8, "length": 4},
    {"least": 9, "most": 20, "length": 3},
    {"least": 21, "most": 60, "length": 2},
    {"least": 61, "most": 2**31 - 1, "length": 1},
]


def similar_interests(
    plain_edges: DataFrame, threshold: float = 0.6, min_interests: int = 5
) -> DataFrame:
    """Return all person pairs whose interests have a Jaccard ``similarity`` >= ``threshold``.

    Only persons with at least ``min_interests`` are compared. The tag catalog bounds the set size.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1: {threshold}")
    exact_threshold = Fraction(str(threshold))
    persons = checkpoint(
        _sort_tags_by_frequency(plain_edges).filter(F.size("tags") >= min_interests)
    )
    sets = checkpoint(persons.groupBy("tags").agg(F.min("person_id").alias("set_id")))
    person_sets = checkpoint(
        skew_join(persons, sets, "tags").select("set_id", "person_id")
    )

    self_pairs = sets.select("set_id", "set_id", F.size("tags"), lit(1.0))
    set_pairs = _find_similar_sets(sets, exact_threshold, min_interests).union(
        self_pairs
    )
    person_set_pairs = checkpoint(
        skew_join(set_pairs, person_sets.toDF("larger", "one"), "larger")
    )
    pairs = tiled_join(
        person_set_pairs, person_sets.toDF("smaller", "other"), "smaller"
    )
    return pairs.filter("larger != smaller OR one < other").select(
        least("one", "other").alias("person_a"),
        greatest("one", "other").alias("person_b"),
        "shared",
        "similarity",
    )


def _sort_tags_by_frequency(plain_edges: DataFrame) -> DataFrame:
    interests = select_relation_edges(
        plain_edges, "person_hasInterest_tag", "person_id", "tag_id"
    )
    with_frequency = lookup_join(
        interests, interests.groupBy("tag_id").count(), "tag_id"
    )
    tags = sort_array(collect_set(struct("count", "tag_id")))["tag_id"]
    return with_frequency.groupBy("person_id").agg(tags.alias("tags"))


def _find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of distinct sets with a Jaccard similarity of at least ``threshold``.

    The output columns are ``larger``, ``smaller``, ``shared`` and ``similarity``.
    """
    size = F.size("tags")
    lower_bound = greatest("least", lit(min_size))
    upper_bound = col("most")

    def ceil_multiply(count: Column, factor: Fraction) -> Column:
        return ceil(count.cast("bigint") * factor.numerator / factor.denominator).cast(
            "int"
        )

    def min_overlap(left_size: Column, right_size: Column) -> Column:
        return ceil_multiply(left_size + right_size, threshold / (1 + threshold))

    schemes = constant(
        _SIGNATURE_SCHEMES, "array<struct<least: int, most: int, length: int>>"
    )
    with_schemes = sets.select("*", inline(schemes)).withColumns(
        {"length": least("length", min_overlap(lower_bound, lower_bound)), "size": size}
    )
    min_match_size = greatest(lower_bound, ceil_multiply(size, threshold))
    larger = with_schemes.filter(min_match_size <= least(size, upper_bound))
    smaller = with_schemes.filter(size.between(lower_bound, upper_bound))
    matches = tiled_join(
        _prefix_signatures(larger, min_overlap(size, min_match_size)).toDF(
            "signature", "larger", "high"
        ),
        _prefix_signatures(smaller, min_overlap(size, size)).toDF(
            "signature", "smaller", "low"
        ),
        "signature",
    )
    is_ordered = "low < high OR low = high AND smaller < larger"
    candidates = matches.filter(is_ordered).filter(
        col("low") >= ceil_multiply(col("high"), threshold)
    )

    pairs = candidates.select("larger", "smaller").distinct()
    for side in pairs.columns:
        pairs = skew_join(pairs, sets.toDF(f"{side}_tags", side), side)
    intersection_size = F.size(array_intersect("larger_tags", "smaller_tags")).cast(
        "bigint"
    )
    shared = col("shared")
    union_size = F.size("larger_tags") + F.size("smaller_tags") - shared
    verified = with_columns_no_pushdown(pairs, {"shared": intersection_size}).filter(
        shared >= ceil_multiply(union_size, threshold)
    )
    return verified.select(
        "larger", "smaller", shared, (shared / union_size).alias("similarity")
    )


def _prefix_signatures(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Return ``signature``, ``set_id`` and ``size`` for each combination of ``length`` prefix tags.

    If two sets share ``min_overlap`` tags, the first ``length`` shared tags fall within the prefix.
    """
    length = col("length")
    prefix = F.slice("tags", 1, col("size") - min_overlap + length)
    signatures = sets.select(xxhash64(length), "set_id", "size", length, prefix)
    columns = ["signature", "set_id", "size", "length", "rest"]
    next_tags = when(length > 0, F.slice("rest", 1, F.size("rest") - length + 1))
    for _ in range(max(scheme["length"] for scheme in _SIGNATURE_SCHEMES)):
        exploded = signatures.toDF(*columns).select(
            "*", posexplode_outer(next_tags).alias("at", "tag")
        )
        signatures = exploded.selectExpr(
            "xxhash64(signature, tag)",
            "set_id",
            "size",
            "length - 1",
            "slice(rest, at + 2, size)",
        )
    return signatures.toDF(*columns).select(columns[:3])
