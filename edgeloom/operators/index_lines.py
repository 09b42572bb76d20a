"""The three kinds of edge index, and the conversion of input lines to index lines for each."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, get, when

from edgeloom.catalog import (
    DIRECTED_RELATIONS,
    FIELD_SEPARATOR,
    KNOWS,
    LIKES,
    Relation,
    Relations,
    resolve_relations,
)
from edgeloom.functions.fields import (
    drop_trailing_empty_fields,
    has_two_fields,
    split_fields,
)


class IndexKind(Enum):
    """Which edge endpoint is used as the index key: the source, the target or both."""

    FORWARD = "forward"
    REVERSE = "reverse"
    DUAL = "dual"

    @property
    def lines_per_edge(self) -> int:
        return 2 if self is IndexKind.DUAL else 1

    def relations(self, selected: Relations | None = None) -> list[Relation]:
        """Resolve the selected relations, falling back to the defaults for this index kind."""
        return resolve_relations(
            _DEFAULT_RELATIONS[self] if selected is None else selected
        )

    def headers(self, relations: Sequence[Relation]) -> dict[str, str]:
        """Return the header line for each relation's index files."""
        is_forward = self is IndexKind.FORWARD
        return {
            r.name: r.header if is_forward else r.reversed_header for r in relations
        }

    def file_name(self, relation: str, file_no: int) -> str:
        return f"{relation}{_NAME_SUFFIXES[self]}-r-{file_no:05d}"


# File name suffix and default relations for each index kind.
_NAME_SUFFIXES = {
    IndexKind.FORWARD: "_fidx",
    IndexKind.REVERSE: "_ridx",
    IndexKind.DUAL: "",
}
_DEFAULT_RELATIONS = {
    IndexKind.FORWARD: LIKES,
    IndexKind.REVERSE: DIRECTED_RELATIONS,
    IndexKind.DUAL: (KNOWS,),
}


def check_indexable(edges: DataFrame, kind: IndexKind) -> DataFrame:
    """Add a rejection ``reason`` to lines with fewer than two fields. Extra fields are allowed."""
    line = col("line")
    normalized = line if kind is IndexKind.FORWARD else drop_trailing_empty_fields(line)
    return edges.withColumn(
        "reason", when(~has_two_fields(normalized), "too_few_fields")
    )


def build_index_lines(edges: DataFrame, kind: IndexKind) -> DataFrame:
    """Build unsorted ``relation``, ``line`` index rows from indexable edges.

    A forward index copies lines. The others drop trailing empty fields and swap the first two
    fields; a dual index also keeps the unswapped line, so n edges always produce 2n lines.
    """
    if kind is IndexKind.FORWARD:
        return edges.select("relation", "line")
    line = drop_trailing_empty_fields(col("line"))
    swapped = _swap_endpoints(line)
    index_line = swapped if kind is IndexKind.REVERSE else explode(array(line, swapped))
    return edges.select("relation", index_line.alias("line"))


def _swap_endpoints(line: Column) -> Column:
    fields = split_fields(line, limit=3)
    return concat_ws(FIELD_SEPARATOR, get(fields, 1), get(fields, 0), get(fields, 2))
