"""Map vertices of all labels to one contiguous id range, as graph engines require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack

from edgeloom.catalog import RELATIONS, SIDES, VERTEX_LABELS
from edgeloom.functions.constants import constant, lookup_by_name
from edgeloom.functions.relations import lookup_by_relation_no, endpoint_label
from edgeloom.operators.edges import compact_edges, drop_null_ends
from edgeloom.operators.joins import lookup_join, skew_join
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.skew import KeyProfile, split_hot_keys
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_count
from edgeloom.runtime.session import bind_to_small_task_session
from edgeloom.sinks.tables import write_table

_LABELS = sorted({relation.label(side) for relation in RELATIONS for side in SIDES})
_LABEL_NOS = {label: code for code, label in enumerate(_LABELS)}
_CATALOG_LABELS = [label for label in _LABELS if label.lower() not in VERTEX_LABELS]
_CATALOG_TARGET_RELATIONS = [
    r.name for r in RELATIONS if r.label("dst") in _CATALOG_LABELS
]
_NON_CATALOG_TARGET_RELATIONS = [
    r.name for r in RELATIONS if r.name not in _CATALOG_TARGET_RELATIONS
]
_SOURCE_KEYS = ["src_label", "src"]


def _label_no(side: str) -> Column:
    return lookup_by_relation_no(
        [_LABEL_NOS[relation.label(side)] for relation in RELATIONS], "int"
    )


def _with_source_label(edges: DataFrame) -> DataFrame:
    return drop_null_ends(edges).withColumn("src_label", endpoint_label("src"))


def build_vertex_dictionary(edges: DataFrame) -> DataFrame:
    """Assign each vertex in ``edges`` a zero-based ``vertex_no``, ordered by label and id."""
    endpoints = stack(lit(2), _label_no("src"), "src", _label_no("dst"), "dst")
    vertices = compact_edges(edges).select(endpoints.alias("label_no", "vertex_id"))
    vertices, vertex_count = checkpoint_with_count(vertices.distinct())
    return number_rows(vertices, [], vertices.columns, "place", vertex_count).select(
        constant(_LABELS, "array<string>")[col("label_no")].alias("vertex_label"),
        "vertex_id",
        (col("place") - 1).alias("vertex_no"),
    )


def renumber_edges(
    edges: DataFrame, dictionary: DataFrame, source_profile: KeyProfile | None = None
) -> DataFrame:
    """Deduplicate edges and add ``src_no`` and ``dst_no`` from ``dictionary``.

    Except for hot keys, one shuffle by source serves both deduplication and the source id join.
    Catalog targets, such as tags and places, are few enough to look up without a second shuffle.
    Edges and vertices are filtered by relation and label name, so scans can skip tables and row
    groups with no matches.
    """
    src_keys, dst_keys = (["label_no", side] for side in SIDES)

    def build_id_lookup(vertices: DataFrame, side: str) -> DataFrame:
        label_no = lookup_by_name(col("vertex_label"), _LABEL_NOS, "int")
        id_lookup = vertices.select(label_no, "vertex_id", "vertex_no")
        # The dictionary is small on disk, but too large in memory to be worth a broadcast.
        return id_lookup.toDF("label_no", side, f"{side}_no").hint("merge")

    def with_label_no(df: DataFrame, side: str) -> DataFrame:
        return df.withColumn("label_no", _label_no(side))

    src_lookup, dst_lookup = (build_id_lookup(dictionary, side) for side in SIDES)
    catalog_lookup = build_id_lookup(
        dictionary.filter(col("vertex_label").isin(_CATALOG_LABELS)), "dst"
    )
    regular, hot = split_hot_keys(
        _with_source_label(edges), _SOURCE_KEYS, source_profile
    )

    def join_source_ids(relations: list[str]) -> DataFrame:
        filtered = compact_edges(regular.filter(col("relation").isin(relations)))
        return with_label_no(filtered, "src").join(src_lookup, src_keys).distinct()

    edges_to_catalog = join_source_ids(_CATALOG_TARGET_RELATIONS)
    other_edges = join_source_ids(_NON_CATALOG_TARGET_RELATIONS)
    if hot is not None:
        hot_edges = with_label_no(compact_edges(hot), "src").distinct()
        other_edges = other_edges.unionByName(
            skew_join(hot_edges, src_lookup, src_keys)
        )
    renumbered = skew_join(
        with_label_no(other_edges, "dst"), dst_lookup, dst_keys
    ).unionByName(
        lookup_join(
            with_label_no(edges_to_catalog, "dst"), catalog_lookup, dst_keys, "inner"
        )
    )
    relation = lookup_by_relation_no(
        [relation.name for relation in RELATIONS], "string"
    )
    return renumbered.select(
        relation.alias("relation"), "src", "dst", "src_no", "dst_no"
    )


def write_dense_graph(edges: DataFrame, output_path: PathLike) -> DataFrame:
    """Write ``<output_path>/vertices`` and ``<output_path>/edges``, and return the edge table."""
    profile = KeyProfile(_with_source_label(edges), _SOURCE_KEYS)
    output_path = Location(edges.sparkSession, output_path)
    edges = bind_to_small_task_session(edges, total=profile.total)
    dictionary = write_table(
        build_vertex_dictionary(edges), output_path / "vertices", compression="zstd"
    )
    renumbered = renumber_edges(edges, dictionary, profile)
    return write_table(renumbered, output_path / "edges", compression="zstd")
