"""Near-duplicate clustering with DartMinHash LSH and exact weighted Jaccard verification.

Two texts share an edge if the weighted Jaccard similarity of their shingles reaches a threshold,
and a duplicate class is a connected component. No step enumerates the candidate pairs of a group,
and no candidate is dropped:

1. Exact duplicates collapse into one node, and each node is hashed to one bucket per band.
2. Each bucket's leader is its first node in a global random order, and buckets with the same
   leader form a candidate group. Near duplicates therefore share a few leaders across all their
   buckets, and a text is shuffled once per leader instead of once per band.
3. Each group is split into tiles of bounded size that all include the leader. A tile finds all its
   edges with one matrix product and returns only a spanning forest. Almost all groups fit one tile.
4. In larger groups, only members of different classes still need comparing. Those with too little
   overlap with other classes are pruned, and the rest are compared block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from edgeloom.llm.batches import chunks, sizes_to_offsets
from edgeloom.llm.columns import join_by_document_keys, document_keys, positions, unpack
from edgeloom.llm.dart_minhash import WeightedSets, band_keys
from edgeloom.operators.components import component_labels
from edgeloom.operators.joins import LookupTable, lookup_join, skew_join
from edgeloom.runtime.scratch import store, store_with_metric

_SIGNATURE_CHUNK_BYTES = 1024 * 1024
# The darts of any text, however short, use as much memory as the shingles of this many bytes.
_DART_BYTES = 4096
_TEXTS_PER_TILE = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s ** band_size) ** n_bands: by
    default 99.93% at 0.8 and 99.999% at 0.85. ``tile_bytes`` is the amount of text that a task
    compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    band_size: int = 6
    seed: int = 0
    tile_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.n_bands, self.band_size, self.tile_bytes
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError("sizes must be positive, and the threshold in (0, 1]")


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row.

    The class id is its smallest document id, and all its other documents are duplicates. Words are
    lowercased, and a text shorter than a shingle counts as one shingle. Null text is treated as
    empty, and a text without words matches only its exact duplicates. Null ids sort last. Rows with
    the same id and text each count towards the class size and get the same result.
    """
    classified = _assign_duplicate_classes(docs, similarity)
    return classified.select("doc_id", "class_id", "class_size", "is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per class of ``near_duplicate_classes``, even if that row repeats."""
    keys = list(document_keys())
    flagged = _assign_duplicate_classes(docs, similarity).filter(col("class_size") > 1)
    is_repeated = ~col("is_duplicate") & (col("count") > 1)
    flagged, n_repeated = store_with_metric(
        flagged.groupBy(*keys, "is_duplicate")
        .count()
        .filter(col("is_duplicate") | is_repeated),
        count_if(is_repeated),
    )
    deduplicated = join_by_document_keys(docs, flagged.select(*keys), "left_anti")
    if n_repeated:
        repeated = join_by_document_keys(
            docs, flagged.filter(is_repeated).select(*keys), "left_semi"
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates(keys))
    return unpack(deduplicated)


def _assign_duplicate_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    text = coalesce("text", lit(""))
    keys = [key.alias(name) for name, key in document_keys().items()]
    load_bytes = greatest(
        octet_length(text), lit(similarity.tile_bytes // _TEXTS_PER_TILE)
    )
    metadata_cols = unhex(md5(text)).alias("digest"), load_bytes.alias("load")
    bands = _lsh_bands(text, similarity).alias("bands")
    signatures = store(docs.select("doc_id", *keys, *metadata_cols, bands))

    distinct_texts = signatures.groupBy("digest").agg(
        F.min(struct(*document_keys(), "doc_id")).alias("first"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("load", "bands")),
    )
    node_cols = {"node": monotonically_increasing_id(), "draw": xxhash64("digest")}
    nodes = store(distinct_texts.withColumns(node_cols))
    members = _candidate_groups(nodes)
    candidate_keys = (
        nodes.join(members, "node", "left_semi")
        .select("node", "first.*")
        .drop("doc_id")
    )
    texts = join_by_document_keys(
        docs.select("doc_id", "text"), candidate_keys, "inner"
    ).select("node", "row.text")
    labels = _cluster_candidates(
        members, store(texts.dropDuplicates(["node"])), similarity
    )

    labelled = _with_labels(nodes.select("node", "digest", "first", "copies"), labels)
    classes = labelled.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    class_by_digest = skew_join(labelled.select("digest", "label"), classes, "label")
    is_canonical = struct(*document_keys()) == struct(
        *(f"first.{name}" for name in document_keys())
    )
    return skew_join(signatures.drop("bands"), class_by_digest, "digest").withColumns(
        {"class_id": col("first.doc_id"), "is_duplicate": ~is_canonical}
    )


def _lsh_bands(text: Column, similarity: Similarity) -> Column:
    @arrow_udf("array<bigint>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        def process_chunk(chunk: pa.Array) -> pa.Array:
            sets = WeightedSets.of_shingles(chunk, similarity.shingle_words)
            signatures = sets.signatures(
                similarity.n_bands * similarity.band_size, similarity.seed
            )
            has_words = sets.masses > 0
            keys = band_keys(signatures, similarity.n_bands)[has_words]
            offsets = sizes_to_offsets(has_words * similarity.n_bands).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, keys.ravel())

        return pa.concat_arrays(
            [
                process_chunk(c)
                for c in chunks(texts, _SIGNATURE_CHUNK_BYTES, _DART_BYTES)
            ]
        )

    return compute_bands(text)


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in the buckets it leads, including itself."""
    bucketed = nodes.select("node", "draw", "load", explode("bands").alias("bucket"))
    buckets = bucketed.groupBy("bucket").agg(
        min_by("node", "draw").alias("leader"), count("*").alias("size")
    )
    shared_buckets = buckets.filter(col("size") > 1).drop("size")
    return store(
        lookup_join(bucketed, shared_buckets, "bucket", "inner")
        .drop("bucket")
        .distinct()
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has an edge."""
    n_tiles = _num_blocks(col("node") != col("leader"), similarity.tile_bytes)
    group_sizes = members.groupBy("leader").agg(n_tiles.alias("n_tiles"))
    large_groups = LookupTable(group_sizes.filter(col("n_tiles") > 1))
    tile_count = coalesce("n_tiles", lit(1))
    member_tile = array(pmod("draw", tile_count))
    tiles = when(col("node") == col("leader"), positions(tile_count)).otherwise(
        member_tile
    )
    assignments = large_groups.join_to(members, "leader").withColumn("tiles", tiles)
    labels = component_labels(_links_in_tiles(assignments, texts, similarity))
    if large_groups.is_empty:
        return labels

    unresolved = _with_labels(
        large_groups.join_to(members, "leader", "left_semi"), labels
    )
    candidates = _filter_cross_class_candidates(unresolved, texts, similarity)
    edges = _links_in_tiles(
        _assign_cross_class_tiles(candidates, similarity), texts, similarity
    )
    return component_labels(edges.union(labels))


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return skew_join(nodes, labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _num_blocks(condition: Column, block_bytes: int) -> Column:
    """Build an aggregate for the number of blocks needed by the rows matching ``condition``."""
    return least(
        ceil(F.sum(when(condition, col("load"))) / block_bytes), count_if(condition)
    )


def _filter_cross_class_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep members whose shingle overlap with other classes in their group reaches the threshold.

    This prunes texts that share only a header or a licence, in time linear in their length.
    """

    @arrow_udf("array<bigint>")
    def extract_units(batch: pa.Array) -> pa.Array:
        def process_chunk(chunk: pa.Array) -> pa.Array:
            rows, units = WeightedSets.of_shingles(
                chunk, similarity.shingle_words
            ).units()
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(chunk))).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, units[np.argsort(rows)].view(np.int64)
            )

        return pa.concat_arrays([process_chunk(chunk) for chunk in chunks(batch)])

    members = store(members)
    with_text = skew_join(members, texts, "node")
    units = with_text.select(
        *members.columns, explode(extract_units("text")).alias("unit")
    )
    unit_flags = units.groupBy("leader", "unit").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    flagged = lookup_join(units, unit_flags.filter("shared"), ["leader", "unit"])
    overlaps = flagged.groupBy(*members.columns).agg(
        (count("shared") / count("*")).alias("share")
    )
    return store(overlaps.filter(col("share") >= similarity.threshold).drop("share"))


def _assign_cross_class_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign ``tiles`` that cover every pair in a group, except pairs within its largest class.

    Members are hashed into blocks, with the largest (main) class last. A tile is a pair of blocks.
    """
    classes = members.groupBy("leader", "label").agg(F.sum("load").alias("load"))
    main_classes = classes.groupBy("leader").agg(
        F.max(struct("load", "label"))["label"].alias("main")
    )
    with_main = lookup_join(members, main_classes, "leader")
    is_main = col("label") == col("main")
    block_bytes = max(similarity.tile_bytes // 2, 1)
    counts = _num_blocks(~is_main, block_bytes).alias("n_other"), _num_blocks(
        is_main, block_bytes
    ).alias("n_main")
    layouts = with_main.groupBy("leader").agg(*counts).filter(col("n_other") > 0)

    n_other = col("n_other")
    n_blocks = col("n_other") + col("n_main")
    block = when(is_main, n_other + pmod("draw", "n_main")).otherwise(
        pmod("draw", n_other)
    )
    paired_blocks = array_remove(
        positions(when(is_main, n_other).otherwise(n_blocks)), block
    )
    tiles = transform(
        paired_blocks, lambda p: least(block, p) * n_blocks + greatest(block, p)
    )
    return lookup_join(with_main, layouts, "leader", "inner").withColumn("tiles", tiles)


def _links_in_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a spanning forest of the similarity graph within each of a leader's ``tiles``."""

    def build_forest(tile: pa.Table) -> pa.Table:
        sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        nodes = tile["node"].to_numpy()
        roots = _component_roots(sets.similarities() >= similarity.threshold, nodes)
        return pa.table({"node": nodes[roots != nodes], "label": roots[roots != nodes]})

    with_text = skew_join(assignments.select("leader", "tiles", "node"), texts, "node")
    tiled = with_text.select("leader", explode("tiles").alias("tile"), "node", "text")
    return tiled.groupBy("leader", "tile").applyInArrow(
        build_forest, "node bigint, label bigint"
    )


def _component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = frontier = np.arange(len(nodes)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component], unvisited = nodes[component].min(), unvisited & ~component
    return roots
