"""Catalog of the relations, vertex labels and list properties in a social-network dataset."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

# Delimiters of the text format, which has no quoting or escaping.
FIELD_SEPARATOR = "|"
LIST_SEPARATOR = ";"

# Edge endpoints, in the order they appear in a line.
SIDES = ("src", "dst")


@dataclass(frozen=True)
class ShardSet:
    """The files in a flat directory that make up one table.

    Edge tables match every ``<name>*.csv``. Vertex and property tables are ``numbered`` and match
    only ``<name>_<digits>_<digits>.csv``, because ``person`` is a prefix of many other tables.
    """

    name: str
    numbered: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(
                f"{self.name!r} is not a table name: use letters, digits and '_'"
            )

    @property
    def glob(self) -> str:
        """A glob that matches every file in this set, and possibly others."""
        return f"{self.name}_[0-9]*.csv" if self.numbered else f"{self.name}*.csv"

    @property
    def ending(self) -> str:
        """A regular expression for the file name suffix that follows ``name``."""
        return r"_[0-9]+_[0-9]+\.csv" if self.numbered else r"(?s:.*)\.csv"

    def matches(self, file_name: str) -> bool:
        return re.fullmatch(self.name + self.ending, file_name) is not None


@dataclass(frozen=True)
class Relation:
    """An edge table: its name, its header line and the table that stores its typed rows."""

    name: str
    header: str
    stored_in: str | None = None

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ValueError(
                f"the header of {self.name} needs a source and a target column"
            )

    @property
    def columns(self) -> list[str]:
        return self.header.split(FIELD_SEPARATOR)

    @property
    def width(self) -> int:
        return len(self.columns)

    def label(self, side: str) -> str:
        """Return the vertex label of the ``src`` or ``dst`` endpoint, as written in the header."""
        return self.columns[SIDES.index(side)].removesuffix(".id")

    @property
    def property_name(self) -> str | None:
        return self.columns[2] if self.width > 2 else None

    @property
    def reversed_header(self) -> str:
        src, dst, *properties = self.columns
        return FIELD_SEPARATOR.join([dst, src, *properties])

    @property
    def shards(self) -> ShardSet:
        return ShardSet(self.name)


@dataclass(frozen=True)
class ListProperty:
    """A multi-valued vertex property, delivered as shards of ``id|value`` lines."""

    name: str
    table: str

    @property
    def shards(self) -> ShardSet:
        return ShardSet(self.table, numbered=True)


def vertex_shards(label: str) -> ShardSet:
    return ShardSet(label, numbered=True)


# The relations of the social network, with the header line of their text shards.
RELATIONS = (
    Relation("comment_hasCreator_person", "Comment.id|Person.id", "plain_edges"),
    Relation("comment_hasTag_tag", "Comment.id|Tag.id", "plain_edges"),
    Relation("comment_isLocatedIn_place", "Comment.id|Place.id", "plain_edges"),
    Relation("comment_replyOf_comment", "Comment.id|Comment.id", "plain_edges"),
    Relation("comment_replyOf_post", "Comment.id|Post.id", "plain_edges"),
    Relation("forum_containerOf_post", "Forum.id|Post.id", "plain_edges"),
    Relation("forum_hasMember_person", "Forum.id|Person.id|joinDate", "dated_edges"),
    Relation("forum_hasModerator_person", "Forum.id|Person.id", "plain_edges"),
    Relation("forum_hasTag_tag", "Forum.id|Tag.id", "plain_edges"),
    Relation(
        "organisation_isLocatedIn_place", "Organisation.id|Place.id", "catalog_edges"
    ),
    Relation("person_hasInterest_tag", "Person.id|Tag.id", "plain_edges"),
    Relation("person_isLocatedIn_place", "Person.id|Place.id", "plain_edges"),
    Relation(
        "person_likes_comment", "Person.id|Comment.id|creationDate", "dated_edges"
    ),
    Relation("person_likes_post", "Person.id|Post.id|creationDate", "dated_edges"),
    Relation(
        "person_studyAt_organisation",
        "Person.id|Organisation.id|classYear",
        "year_edges",
    ),
    Relation(
        "person_workAt_organisation", "Person.id|Organisation.id|workFrom", "year_edges"
    ),
    Relation("place_isPartOf_place", "Place.id|Place.id", "catalog_edges"),
    Relation("post_hasCreator_person", "Post.id|Person.id", "plain_edges"),
    Relation("post_hasTag_tag", "Post.id|Tag.id", "plain_edges"),
    Relation("post_isLocatedIn_place", "Post.id|Place.id", "plain_edges"),
    Relation(
        "tagclass_isSubclassOf_tagclass", "TagClass.id|TagClass.id", "catalog_edges"
    ),
    Relation("tag_hasType_tagclass", "Tag.id|TagClass.id", "catalog_edges"),
    Relation("person_knows_person", "Person.id|Person.id|creationDate", "knows_edges"),
)

KNOWS = "person_knows_person"
MEMBERSHIP = "forum_hasMember_person"
LIKES = ("person_likes_comment", "person_likes_post")
DATED_RELATIONS = (MEMBERSHIP, *LIKES)
DIRECTED_RELATIONS = tuple(
    relation.name for relation in RELATIONS if relation.name != KNOWS
)

# Timestamp-valued and year-valued edge properties.
TIME_PROPERTIES = ("creationDate", "joinDate")
YEAR_PROPERTIES = ("classYear", "workFrom")

# Vertex labels that have their own shards, as they appear in file names.
VERTEX_LABELS = ("person", "forum", "post", "comment")

# The list properties of a person, in the order in which they are appended to a person line.
PERSON_PROPERTIES = (
    ListProperty("email", "person_email_emailaddress"),
    ListProperty("language", "person_speaks_language"),
)

EDGE_SHARDS = tuple(relation.shards for relation in RELATIONS)
VERTEX_SHARDS = tuple(map(vertex_shards, VERTEX_LABELS))
PROPERTY_SHARDS = tuple(p.shards for p in PERSON_PROPERTIES)

# Maps each column of the stored person table to its name in the shard header.
PERSON_COLUMNS = {
    "person_id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "gender": "gender",
    "birthday": "birthday",
    "created_at": "creationDate",
    "about": "about",
}

Relations = Iterable[str | Relation]


def resolve_relations(relations: Relations) -> list[Relation]:
    """Resolve names against the catalog, passing ``Relation`` instances through unchanged."""
    by_name = {relation.name: relation for relation in RELATIONS}
    resolved: dict[str, Relation] = {}
    for item in [relations] if isinstance(relations, str | Relation) else relations:
        relation = item if isinstance(item, Relation) else by_name.get(item)
        if relation is None:
            raise ValueError(f"unknown relation {item!r}")
        resolved[relation.name] = relation
    if not resolved:
        raise ValueError("no relation was chosen")
    return list(resolved.values())
