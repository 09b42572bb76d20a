"""Prune orphans from the stored graph by cascading deletes from missing vertices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, stack, when

from edgeloom.catalog import RELATIONS, SIDES
from edgeloom.functions.constants import lookup_by_name
from edgeloom.graph.chains import descendants
from edgeloom.operators.edges import select_relation_edges
from edgeloom.operators.joins import LookupTable, skew_join
from edgeloom.runtime.files import PathLike
from edgeloom.runtime.scratch import checkpoint
from edgeloom.sinks.tables import write_table

_VERTEX_KEY = ("label_no", "id")
_LABEL_CODES = {"Person": 0, "Forum": 1, "Post": 2, "Comment": 3}


def find_valid_vertices(edges: DataFrame, persons: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct ``id`` of each vertex that satisfies referential integrity, by label.

    A person requires a row in ``persons``, a forum a valid moderator, and a post a valid creator
    and forum. A comment requires a valid creator and parent, and therefore a valid reply chain up
    to a post. If a vertex has several references of one kind, one valid reference is enough.
    """

    def find_linked_ids(
        relation: str,
        valid_ids: DataFrame,
        endpoint_aliases: tuple[str, str] = ("id", "other"),
    ) -> DataFrame:
        relation_edges = select_relation_edges(edges, relation, *endpoint_aliases)
        return (
            skew_join(relation_edges, valid_ids.toDF("other"), "other", "left_semi")
            .select("id")
            .distinct()
        )

    person_ids = checkpoint(persons.select(col("person_id").alias("id")).distinct())
    forum_ids = checkpoint(find_linked_ids("forum_hasModerator_person", person_ids))
    posts_with_forum = find_linked_ids(
        "forum_containerOf_post", forum_ids, ("other", "id")
    )
    post_ids = checkpoint(
        find_linked_ids("post_hasCreator_person", person_ids).join(
            posts_with_forum, "id"
        )
    )

    comments_with_creator = checkpoint(
        find_linked_ids("comment_hasCreator_person", person_ids)
    )
    replies = select_relation_edges(edges, "comment_replyOf_comment", "id", "parent")
    comment_ids = descendants(
        skew_join(replies, comments_with_creator, "id", "left_semi"),
        find_linked_ids("comment_replyOf_post", post_ids).join(
            comments_with_creator, "id"
        ),
    )
    return {
        "Person": person_ids,
        "Forum": forum_ids,
        "Post": post_ids,
        "Comment": comment_ids,
    }


def prune_orphans(edges: DataFrame, persons: DataFrame, out: PathLike) -> DataFrame:
    """Write the rows of ``load_edges`` partitioned by ``fate`` and relation, and return the table.

    An edge is ``kept`` if each endpoint is returned by ``find_valid_vertices`` or belongs to the
    static catalog of tags, places and organisations; otherwise it is ``removed``. To delete persons
    along with their content and all replies to it, omit them from ``persons``.
    """
    invalid_endpoints = LookupTable(
        _find_invalid_endpoints(edges, persons).withColumn("is_missing", lit(True))
    )
    is_dangling = isnull("id") | col("is_missing")
    status = when(is_dangling, "removed").otherwise(col("fate")).alias("fate")
    flagged = edges.withColumn("fate", lit("kept"))
    for side in SIDES:
        joined = invalid_endpoints.join_to(
            flagged.select("*", *_endpoint_key(side)), _VERTEX_KEY
        )
        flagged = joined.select(*edges.columns, status)
    return write_table(flagged, out, ["fate", "relation"])


def _endpoint_key(side: str) -> list[Column]:
    """Return an endpoint's ``_VERTEX_KEY`` columns. Static catalog labels have a null code."""
    label_codes = {r.name: _LABEL_CODES.get(r.label(side)) for r in RELATIONS}
    label_code = lookup_by_name(col("relation"), label_codes, "int")
    return [label_code.alias("label_no"), col(side).alias("id")]


def _find_invalid_endpoints(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the keys of edge endpoints that are not valid vertices.

    These are normally rare, so their edges can be flagged without a shuffle.
    """
    valid_vertex_dfs = (
        ids.select(lit(_LABEL_CODES[label]), "id", lit(True))
        for label, ids in find_valid_vertices(edges, persons).items()
    )
    endpoint_keys = stack(lit(2), *_endpoint_key("src"), *_endpoint_key("dst")).alias(
        *_VERTEX_KEY
    )
    endpoints = edges.select(endpoint_keys, lit(False).alias("is_sound")).dropna()
    by_vertex = reduce(DataFrame.union, valid_vertex_dfs, endpoints).groupBy(
        *_VERTEX_KEY
    )
    vertex_validity = by_vertex.agg(bool_or("is_sound").alias("is_sound"))
    return vertex_validity.filter("NOT is_sound").select(*_VERTEX_KEY)
