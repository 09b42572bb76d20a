"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgeloom.llm.tables import SCHEMAS
from tests.support import make_df

# Names that collide with the operators' temporary columns or need careful quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "text_hash",
        "path",
        "node",
        "label",
        "size",
        "weight",
        "count",
        "start",
    ),
    *(
        "draw",
        "origin",
        "target",
        "stratum",
        "values",
        "runs",
        "best",
        "_route",
        "a.b",
        "c`d e",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "１２ ３４ — 56",
    "a b c\x00d \U0001f600",
)


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return the text with the words at ``positions`` replaced by placeholder words."""
    return " ".join(
        f"zz{n}q{mark}" if n in positions else w for n, w in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS`` appended.

    Each row holds ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``.
    """
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    docs = make_df(spark, padded_rows, SCHEMAS["documents"])
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[name])


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert set(CONFLICTING_COLUMNS) <= set(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
