"""A small skewed dataset covering every kind of bad data; a third of the rows share one hot key.

All names, addresses and malformed lines here are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from edgeloom.catalog import (
    PERSON_PROPERTIES,
    RELATIONS,
    TIME_PROPERTIES,
    YEAR_PROPERTIES,
    Relation,
)

HOT_ID = 7
EDGE_CASE_IDS = [None, None, 0, -3, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
EDGE_CASE_ID_TEXTS = [
    *[
        "",
        "007",
        "00",
        "0",
        "0" * 30 + "7",
        "-1",
        "+7",
        " 7",
        "7 ",
        "7x",
        '"7"',
        "1e1",
        "7\0",
    ],
    *["７", "1\U0001f600", "1～", str(2**63 - 1), str(2**63)],
]
TIME_TEXTS = [
    "2024-03-10T02:30:00.000+0000",
    "2024-02-29T23:59:59.999-0930",
    "2021-01-01T00:00:00.001+1800",
    "1500-03-01T12:00:00.000+0000",
    "2024-01-01T00:00:00.000+1801",
    "2023-02-29T00:00:00.000+0000",
    "2024-01-01T24:00:00.000+0000",
    "2024-01-01T23:59:60.000+0000",
    "2024-01-01T00:00:00.000+0060",
    "2024-01-01T00:00:00.000Z",
    "2024-01-01 00:00:00.000+0000",
    "2024-01-01T00:00:00+0000",
    "",
]
YEAR_TEXTS = ["2001", "1999", "0042", "", "99", "20011", "-200", " 2001"]
DATE_TEXTS = ["1990-05-17", "2000-02-29", "1900-02-29", "1990-5-17", "1990-05-17 ", ""]
WORDS = [
    "ab",
    "Ab",
    "zoë",
    " x ",
    '"q',
    "a;b",
    "#n",
    "\\N",
    "\U0001f600",
    "～",
    "a\tb",
    "",
]
STORED_WORDS = [*WORDS, None, "a|b", "a\nb", "a\rb"]
PERSON_HEADERS = [
    "id|firstName|lastName|gender|birthday|creationDate|about",
    "id|about|nickname|creationDate|lastName|firstName|birthday",
    "\N{BYTE ORDER MARK}id|gender|gender|FIRSTNAME",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    return {
        "edge_lines": _to_shuffled_line_rows(_random_edge_shards(rng)),
        "vertex_lines": _to_shuffled_line_rows(_random_vertex_shards(rng)),
        "property_lines": _to_shuffled_line_rows(_random_property_shards(rng)),
        "plain_edges": _random_stored_edges(rng, "plain_edges", 45),
        "catalog_edges": _random_stored_edges(rng, "catalog_edges", 30),
        "dated_edges": [
            (*e, *_random_edge_timestamps(rng))
            for e in _random_stored_edges(rng, "dated_edges", 120)
        ],
        "knows_edges": [
            (*e[1:], *_random_edge_timestamps(rng))
            for e in _random_stored_edges(rng, "knows_edges", 100)
        ],
        "year_edges": [
            (*edge, rng.choice([None, 1999, 2001, 2001, -5]))
            for edge in _random_stored_edges(rng, "year_edges", 50)
        ],
        "persons": [_random_person(rng) for _ in range(45)],
        "person_emails": [_random_stored_value(rng) for _ in range(120)],
        "person_languages": [_random_stored_value(rng) for _ in range(60)],
    }


def _random_id(rng: Random) -> int | None:
    candidates = [HOT_ID, rng.randint(1, 24), rng.choice(EDGE_CASE_IDS)]
    return rng.choices(candidates, [33, 57, 10])[0]


def _random_id_text(rng: Random) -> str:
    candidates = [str(HOT_ID), str(rng.randint(1, 24)), rng.choice(EDGE_CASE_ID_TEXTS)]
    return rng.choices(candidates, [33, 52, 15])[0]


def _random_timestamp(rng: Random) -> datetime | None:
    """Return a timestamp near a DST transition, a month boundary or midsummer, or sometimes None.

    Values are clustered, so they are often only half an hour apart.
    """
    base_time = rng.choice(
        [datetime(2023, 3, 12, 2), datetime(2023, 4, 1), datetime(2023, 7, 1)]
    )
    offset = timedelta(
        minutes=15 * rng.randint(-6, 6), microseconds=rng.choice([0, 0, 1, 999_999])
    )
    return base_time + offset if rng.random() > 0.1 else None


def _random_edge_timestamps(rng: Random) -> tuple[datetime | None, datetime]:
    return _random_timestamp(rng), datetime(
        2023, rng.choice([3, 4, 7]), rng.choice([1, 8, 19])
    )


def _random_stored_edges(
    rng: Random, table: str, rows_per_relation: int
) -> list[tuple]:
    names = [r.name for r in RELATIONS if r.stored_in == table] * rows_per_relation
    return [
        (name, _random_id(rng), _random_id(rng))
        for name in [*names, "odd relation/1%", "1"]
    ]


def _random_person(rng: Random) -> tuple:
    first_name, last_name, gender, about = (rng.choice(STORED_WORDS) for _ in range(4))
    birthday = rng.choice([None, date(1990, 5, 17), date(987, 1, 2)])
    return (
        _random_id(rng) or HOT_ID,
        first_name,
        last_name,
        gender,
        birthday,
        _random_timestamp(rng),
        about,
    )


def _random_stored_value(rng: Random) -> tuple:
    return _random_id(rng), rng.randint(-2, 9), rng.choice(STORED_WORDS)


def _random_line(rng: Random, fields: list[str], header: str) -> str:
    line = "|".join(fields)
    malformed = [
        f"{line}|",
        f"{line}||",
        f"{line}|more",
        fields[0],
        f"{fields[0]}|",
        "",
        "|",
        header,
    ]
    return line if rng.random() > 0.2 else rng.choice(malformed)


def _random_field(rng: Random, column: str) -> str:
    if column in TIME_PROPERTIES:
        return rng.choice(TIME_TEXTS[:4] * 3 + TIME_TEXTS)
    if column in YEAR_PROPERTIES:
        return rng.choice(YEAR_TEXTS)
    return rng.choice(DATE_TEXTS if column == "birthday" else WORDS)


def _random_edge_line(rng: Random, relation: Relation) -> str:
    properties = [_random_field(rng, column) for column in relation.columns[2:]]
    return _random_line(
        rng, [_random_id_text(rng), _random_id_text(rng), *properties], relation.header
    )


def _random_edge_shards(rng: Random) -> dict[str, list[str]]:
    """Generate edge shards. The first relation has none and the second has a header-only shard."""
    shards = {f"{RELATIONS[1].name}.csv": [RELATIONS[1].header], "notes.txt": ["1|2"]}
    for relation in RELATIONS[2:]:
        headers_by_suffix = {"_0_0.csv": [relation.header]}
        if relation.width > 2:
            headers_by_suffix |= {
                "_10_0.csv": [],
                "_late_ é+%41[1].csv": ["src|dst"],
                "_0_0.csv.tmp": [],
            }
        for suffix, header_lines in headers_by_suffix.items():
            lines = [_random_edge_line(rng, relation) for _ in range(25)]
            shards[relation.name + suffix] = header_lines + lines
    shards["person_knows_person_2_0.csv"] = ["7|7|"] * 450
    shards["person_likes_post_2_0.csv"] = [f"7|7|{n % 3}" for n in range(450)]
    return shards


def _random_vertex_shards(rng: Random) -> dict[str, list[str]]:
    headers = {
        f"person_{n}_0.csv": header for n, header in zip((2, 10, 0), PERSON_HEADERS)
    }
    headers |= dict.fromkeys(
        ["post_0_0.csv", "comment_0_0.csv", "person_0_0.csv.bak"], "id|text"
    )
    shards = {"person_3_0.csv": ["id"], "person_4_0.csv": ["", "5", ""]}
    for name, header in headers.items():
        columns = header.split("|")[1:]
        rows = [
            [_random_id_text(rng), *(_random_field(rng, column) for column in columns)]
            for _ in range(22)
        ]
        shards[name] = [header, *(_random_line(rng, fields, header) for fields in rows)]
    return shards


def _random_property_shards(rng: Random) -> dict[str, list[str]]:
    return {
        f"{p.table}_{shard_id}_0.csv": [
            _random_line(
                rng, [_random_id_text(rng), rng.choice(WORDS)], "Person.id|value"
            )
            for _ in range(60)
        ]
        for p in PERSON_PROPERTIES
        for shard_id in ("2", "10", "old")
    }


def _to_shuffled_line_rows(shards: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (name, *row)
        for name, lines in shards.items()
        for row in enumerate(lines, start=1)
    ]
    return Random(0).sample(rows, len(rows))
