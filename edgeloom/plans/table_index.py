"""Build edge indexes from tables instead of delivered shards."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from edgeloom.catalog import Relation, resolve_relations
from edgeloom.errors import OutputExistsError
from edgeloom.functions.fields import (
    has_reserved_chars,
    join_fields,
    second_field,
    starts_with_digit,
)
from edgeloom.functions.values import as_text
from edgeloom.operators.edges import KeyOrder, sort_key
from edgeloom.operators.index_lines import IndexKind, build_index_lines
from edgeloom.plans.index import publish_relation
from edgeloom.runtime.files import Location, PathLike, move_files
from edgeloom.sinks.ordered import Layout, stage_ordered_parquet, stage_ordered_text
from edgeloom.sinks.quarantine import OnMalformed, handle_malformed


def write_text_index(
    edges: DataFrame,
    out: PathLike,
    relation: Relation | str,
    kind: IndexKind | str,
    *,
    layout: Layout = Layout.WHOLE_KEYS,
    on_malformed: OnMalformed = "error",
) -> Location:
    """Build ``<out>/<relation>`` from a table, in the same format as ``index_dataset``.

    ``edges`` must have the columns of the relation's header, in order and of any type. A row is
    malformed if its source does not start with a digit, its target is missing, or a value contains
    a separator.
    """
    kind, (relation,) = IndexKind(kind), resolve_relations(relation)
    folder = Location(edges.sparkSession, out) / relation.name
    if len(edges.columns) != relation.width:
        raise ValueError(f"{relation.name} needs the columns {relation.header}")
    if folder.exists():
        raise OutputExistsError(f"{folder} already exists")

    line = col("line")
    fields = [as_text(col(name), dtype) for name, dtype in edges.dtypes]
    reason = when(
        has_reserved_chars(concat_ws("", *fields)), "separator_in_value"
    ).when(~starts_with_digit(line) | (second_field(line) == ""), "bad_id")
    lines = edges.withColumns(
        {"relation": lit(relation.name), "line": join_fields(*fields)}
    )
    entries = build_index_lines(
        handle_malformed(lines.withColumn("reason", reason), on_malformed), kind
    )
    with folder.parent.staging() as staging:
        staged_files = stage_ordered_text(
            entries, staging / "sorted", kind.headers([relation]), layout
        )
        publish_relation(staged_files[relation.name], folder, kind)
    return folder


def write_columnar_index(
    edges: DataFrame,
    out: PathLike,
    key: str,
    layout: Layout = Layout.WHOLE_KEYS,
    order: KeyOrder = "native",
) -> Location:
    """Write typed ``edges`` to ``<out>/<relation>/`` as Parquet, sorted by ``key`` ascending."""
    out = Location(edges.sparkSession, out).require_empty()
    with out.staging() as staging:
        staged_files = stage_ordered_parquet(
            edges, staging / "sorted", sort_key(key, order), layout
        )
        for relation, files in staged_files.items():
            folder = (out / quote(relation, safe="")).make_folder()
            move_files(
                (file, folder / f"part-{n:05d}.parquet") for n, file in enumerate(files)
            )
    out.mark_complete()
    return out
