"""Build a verified, load-ready dataset from a delivery."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, is_valid_utf8, lit

from edgeloom.catalog import EDGE_SHARDS, PROPERTY_SHARDS, vertex_shards
from edgeloom.errors import VerificationError
from edgeloom.operators.index_lines import IndexKind, check_indexable
from edgeloom.plans.index import index_dataset
from edgeloom.plans.merge import merge_vertex_properties
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.quarantine import filter_accepted
from edgeloom.sinks.tables import write_table
from edgeloom.sources.edges import edge_lines
from edgeloom.sources.indexes import inspect_index
from edgeloom.sources.text import read_lines, read_numbered_lines, require_shards
from edgeloom.sources.vertices import parse_vertices

MERGED_FOLDER = "merged"
MANIFEST_FOLDER = "manifest"


def prepare_dataset(
    spark: SparkSession,
    source: PathLike,
    out: PathLike,
    *,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Write ``forward``, ``reverse``, ``dual`` and ``merged`` under ``out``, and verify them.

    ``<out>/_SUCCESS`` is written only after every output passes verification. The returned
    manifest, also written to ``<out>/manifest``, lists each output's ``data_lines`` and
    ``distinct_keys``. ``resume`` builds only incomplete outputs but still verifies all of them.
    """
    source, out = Location(spark, source), Location(spark, out)
    require_shards(source, [*EDGE_SHARDS, *PROPERTY_SHARDS, vertex_shards("person")])
    if out.is_complete() or not resume:
        out.require_empty()

    def index_and_verify(kind: IndexKind) -> DataFrame:
        index_dataset(
            spark, source, out / kind.value, kind, strict=strict, resume=resume
        )
        return verify_index(spark, source, out / kind.value, kind)

    def merge_and_verify() -> DataFrame:
        folder = out / MERGED_FOLDER
        if not folder.is_complete():
            merge_vertex_properties(
                spark, source, folder, strict=strict, overwrite=resume
            )
        return verify_merge(spark, source, folder)

    reports = run_concurrently(
        spark,
        *(partial(index_and_verify, kind) for kind in IndexKind),
        merge_and_verify,
    )
    (out / MANIFEST_FOLDER).set_aside()
    manifest = write_table(
        reduce(DataFrame.unionByName, reports), out / MANIFEST_FOLDER
    )
    out.mark_complete()
    return manifest


def verify_index(
    spark: SparkSession, source: PathLike, index_dir: PathLike, kind: IndexKind
) -> DataFrame:
    """Check the headers, key order and line counts of an index, and return its manifest rows."""
    index_dir, relations = Location(spark, index_dir), kind.relations()
    headers = kind.headers(relations)
    if missing := [name for name in headers if not (index_dir / name).is_complete()]:
        raise VerificationError(f"{index_dir} lacks {', '.join(missing)}")
    report = checkpoint(inspect_index(spark, [index_dir / name for name in headers]))
    stats_by_relation = {row.relation: row for row in report.collect()}

    source_lines = edge_lines(
        read_lines(spark, source, [r.shards for r in relations]), relations
    )
    source_counts = dict(
        filter_accepted(check_indexable(source_lines, kind))
        .groupBy("relation")
        .count()
        .collect()
    )
    for name, header in headers.items():
        expected = source_counts.get(name, 0) * kind.lines_per_edge
        row = stats_by_relation.get(name)
        if (
            row is None
            or row.edges != expected
            or row.header != header
            or row.order_faults
        ):
            raise VerificationError(
                f"{index_dir / name} should hold {expected} ordered edges: {row}"
            )
    return report.select(
        lit(kind.value).alias("kind"),
        col("relation").alias("output_name"),
        col("edges").alias("data_lines"),
        col("runs").alias("distinct_keys"),
    )


def verify_merge(
    spark: SparkSession, source: PathLike, merged_dir: PathLike
) -> DataFrame:
    """Check by count that the merge kept all valid UTF-8 person lines; return its manifest row."""

    def read_persons(folder: PathLike) -> DataFrame:
        lines = read_numbered_lines(spark, folder, [vertex_shards("person")])
        return parse_vertices(lines, ["person"])

    report = checkpoint(
        read_persons(merged_dir).agg(
            lit(MERGED_FOLDER).alias("kind"),
            lit("person").alias("output_name"),
            count("*").alias("data_lines"),
            count_distinct("vertex_id").alias("distinct_keys"),
        )
    )
    expected = read_persons(source).filter(is_valid_utf8("line")).count()
    if (actual := report.first().data_lines) != expected:
        raise VerificationError(
            f"{merged_dir} holds {actual} person lines instead of {expected}"
        )
    return report
