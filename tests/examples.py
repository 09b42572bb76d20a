"""Small synthetic raw input and graph tables, with hand-computed expected query results.

Post 7 and comment 7 share an id. Post 7 has two creators, and post 8's creator does not exist.
Comment 6 has two parents: post 8 and comment 7.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from edgeloom.catalog import KNOWS, MEMBERSHIP

POSTED = "post_hasCreator_person"
COMMENTED = "comment_hasCreator_person"
POST_LIKES = "person_likes_post"
COMMENT_LIKES = "person_likes_comment"
TAGS = "post_hasTag_tag"
EMAILS = "person_email_emailaddress_0_0.csv"
LANGUAGES = "person_speaks_language_0_0.csv"
FIRST = "2024-01-01T01:00:00.000+0100"
SECOND = "2024-01-02T00:00:00.000+0000"
NEW_YEAR = datetime(2024, 1, 1)


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2023, 1, 1) + timedelta(days=offset)


def _to_line_rows(shards: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, *line) for name, lines in shards.items() for line in enumerate(lines, 1)
    ]


def _edges(relations: dict[str, list[tuple]]) -> list[tuple]:
    return [(name, *edge) for name, edges in relations.items() for edge in edges]


def _with_timestamps(rows: list[tuple]) -> list[tuple]:
    return [(*row[:-1], day(row[-1]), NEW_YEAR) for row in rows]


_KNOWS_LINES = [f"1|2|{FIRST}", f"2|1|{SECOND}", f"1|03|{FIRST}", "3|", ""]
EXAMPLE_TABLES = {
    "edge_lines": _to_line_rows(
        {
            f"{KNOWS}_0.csv": ["Person.id|Person.id|creationDate", *_KNOWS_LINES],
            f"{POSTED}_0.csv": ["7|1", "8|3", "7|2"],
            f"{COMMENTED}_0.csv": ["comment.id|person.id", "7|2"],
            "notes.txt": ["1|2"],
        }
    ),
    "vertex_lines": _to_line_rows(
        {
            "person_0_0.csv": [
                "id|firstName|birthday",
                "1|Ana|1990-02-30",
                "2||1991-03-04",
                "x",
            ],
            "person_1_0.csv": ["id|creationDate", f"1|{FIRST}", "3|"],
            "post_0_0.csv": ["id|creationDate", f"7|{SECOND}", f"7|{FIRST}"],
            "comment_0_0.csv": ["id|creationDate", f"7|{FIRST}"],
        }
    ),
    "property_lines": _to_line_rows(
        {
            EMAILS: ["2|lost", "1|a;b", "1|c|d", "9|e", "2|"],
            LANGUAGES: ["id|language", "2|ko"],
        }
    ),
    "persons": [
        (person, None, None, None, None, day(creation_day), None)
        for person, creation_day in [(1, 10), (1, None), (2, 0), (3, None), (4, None)]
    ],
    "knows_edges": _with_timestamps(
        [
            (1, 2, 5),
            (2, 1, 20),
            (1, 3, None),
            (2, 3, 200),
            (4, 3, 200),
            (1, 1, 1),
            (None, 2, 1),
        ]
    ),
    "plain_edges": _edges(
        {
            POSTED: [(7, 1), (7, 2), (8, 9)],
            COMMENTED: [(7, 3), (6, 2)],
            "comment_replyOf_post": [(7, 7), (6, 8)],
            "comment_replyOf_comment": [(6, 7)],
            "forum_containerOf_post": [(50, 7), (50, 8)],
            "forum_hasModerator_person": [(50, 1)],
            TAGS: [(7, 30), (7, 30), (7, 31)],
            "comment_hasTag_tag": [(7, 31), (7, None)],
            "person_isLocatedIn_place": [(1, 100), (1, 101), (2, 100), (3, 101)],
            "person_hasInterest_tag": [(3, 30), (4, 30)],
        }
    ),
    "catalog_edges": _edges(
        {
            "place_isPartOf_place": [(100, 200), (101, 201)],
            "tag_hasType_tagclass": [(30, 40), (31, 41)],
            "tagclass_isSubclassOf_tagclass": [(41, 40), (40, 41), (42, 40)],
        }
    ),
    "dated_edges": _with_timestamps(
        _edges(
            {
                POST_LIKES: [(2, 7, 3), (2, 7, 40), (4, 7, 40), (1, 7, None)],
                COMMENT_LIKES: [(1, 7, 4)],
                MEMBERSHIP: [(50, 1, 10), (50, 4, 200)],
            }
        )
    ),
    "year_edges": _edges(
        {
            "person_workAt_organisation": [
                (2, 60, 2010),
                (2, 60, 2005),
                (3, 60, None),
                (4, 61, 2),
            ],
            "person_studyAt_organisation": [(1, 62, 1999)],
        }
    ),
    "person_emails": [
        (1, 1, "A "),
        (2, 2, "a"),
        (2, 1, "b"),
        (3, 1, "b"),
        (4, 1, ""),
        (5, 1, ""),
    ],
}

SMALL_GRAPH_TABLES = {
    "plain_edges": _edges({TAGS: [(1, 5), (1, 5), (1, 6), (2, 5), (None, 5)]}),
    "knows_edges": _with_timestamps([(1, 1, 1), (1, 2, 1)]),
}


def _expected_pagerank() -> list[tuple]:
    score = dict.fromkeys([1, 2, 3, 4], 0.25)
    for _ in range(20):
        contribs = {
            1: score[2] + score[4] / 2,
            2: (score[1] + score[4]) / 2,
            3: score[1] / 2,
            4: 0,
        }
        score = {
            person: 0.15 / 4 + 0.85 * (contribs[person] + score[3] / 4)
            for person in score
        }
    return [*score.items()]


def _expected_pruned_edges() -> list[tuple]:
    removed = [
        (POSTED, 8, 9),
        ("forum_containerOf_post", 50, 8),
        ("comment_replyOf_post", 6, 8),
    ]
    edges = [(KNOWS, *row[:2]) for row in EXAMPLE_TABLES["knows_edges"]]
    for kind in ("plain", "dated", "year", "catalog"):
        edges += [row[:3] for row in EXAMPLE_TABLES[f"{kind}_edges"]]
    return [
        (*edge, "removed" if edge in removed or None in edge else "kept")
        for edge in edges
    ]


def _expected_ranking(relation: str, side: str, counts: dict[str, int]) -> list[tuple]:
    ranked = enumerate(counts.items(), 1)
    total = sum(counts.values())
    return [
        (relation, side, rank, key, count, count / total)
        for rank, (key, count) in ranked
    ]


SMALL_GRAPH_EXPECTED = {
    "relation_statistics": [(TAGS, 5, 1, 3, 2, 2, 2, 2), (KNOWS, 2, 0, 2, 1, 2, 2, 1)],
    "degree_histogram": [
        (*group_key, *counts)
        for group_key in [(TAGS, "out"), (TAGS, "in"), (KNOWS, "both")]
        for counts in [(3, 1, 1), (1, 1, 2)]
    ],
    "approx_degree_quantiles": [
        (TAGS, direction, *quantile, 2)
        for direction in ("out", "in")
        for quantile in [(50, 1), (90, 3), (99, 3)]
    ],
    "dense_vertex_ids": [
        *[(KNOWS, 1, 1, 0, 0), (KNOWS, 1, 2, 0, 1)],
        *[(TAGS, 1, 5, 2, 4), (TAGS, 1, 6, 2, 5), (TAGS, 2, 5, 3, 4)],
    ],
}
