"""Feeds of recent messages by each person's friends, built directly from raw delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    dense_rank,
    desc,
    get,
    substring_index,
    when,
)

from edgeloom.catalog import KNOWS
from edgeloom.functions.fields import count_fields, split_fields
from edgeloom.functions.values import parse_time
from edgeloom.graph.views import friend_arcs
from edgeloom.operators.joins import skew_join
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.operators.ranking import top_k
from edgeloom.sources.edges import parse_well_formed_edges
from edgeloom.sources.text import with_headers
from edgeloom.sources.vertices import parse_vertices

_KINDS = ("comment", "post")
_MESSAGE_KEYS = ["kind", "message_id"]


def build_friend_feeds(
    edge_lines: DataFrame, vertex_lines: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` latest posts and comments created by each person's friends.

    Ids are strings. Ties are broken by kind (comments first), then by ascending id. Any message in
    a feed is also among its creator's ``k`` latest, so only those are joined to the friend edges.
    """
    newest_first = [desc("created_at"), *_MESSAGE_KEYS]
    creators = _edges(edge_lines, [f"{kind}_hasCreator_person" for kind in _KINDS])
    creators = creators.select(
        substring_index("relation", "_", 1), "src", "dst"
    ).distinct()
    messages = skew_join(
        creators.toDF(*_MESSAGE_KEYS, "creator"),
        _message_creation_times(vertex_lines),
        _MESSAGE_KEYS,
    )
    latest_messages = top_k(messages, ["creator"], newest_first, k).drop("rank_no")

    friends = friend_arcs(_edges(edge_lines, [KNOWS])).toDF("person_id", "creator")
    candidates = skew_join(friends, latest_messages, "creator")
    # Two friends may have created the same message; dense_rank gives the duplicates the same rank.
    rank_no = dense_rank().over(Window.partitionBy("person_id").orderBy(*newest_first))
    ranked = candidates.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)
    return ranked.select(
        "person_id", "rank_no", *_MESSAGE_KEYS, "created_at"
    ).distinct()


def _edges(edge_lines: DataFrame, relations: list[str]) -> DataFrame:
    return parse_well_formed_edges(edge_lines, relations).filter(col("dst") != "")


def _message_creation_times(vertex_lines: DataFrame) -> DataFrame:
    """Return the earliest valid ``created_at`` for each message.

    Lines whose field count differs from their header's are ignored.
    """
    line, header = col("line"), col("header")
    lines = parse_vertices(with_headers(vertex_lines), _KINDS)
    date_index = array_position(split_fields(header), "creationDate").cast("int") - 1
    raw_date = when(
        count_fields(line) == count_fields(header), get(split_fields(line), date_index)
    )
    messages = with_columns_no_pushdown(lines, {"text": raw_date}).groupBy(
        "vertex_label", "vertex_id"
    )
    return (
        messages.agg(F.min(parse_time(col("text"))))
        .toDF(*_MESSAGE_KEYS, "created_at")
        .dropna()
    )
