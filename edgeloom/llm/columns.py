"""Column expressions for documents, and helpers for adding result columns to any schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from edgeloom.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"
_MAX_DOC_ID = 2**63 - 1


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text``, on ASCII whitespace by default. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def positions(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def document_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold using the CRC-32 of ``doc_id`` cast to string."""
    return crc32(col("doc_id").cast("string")) % n_folds


def document_keys() -> dict[str, Column]:
    """Return two non-null join keys that identify a document by its id and text.

    The keys sort in ``doc_id`` order, with null ids last.
    """
    return {
        "doc_key": coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)),
        "text_hash": xxhash64("text"),
    }


def pack(docs: DataFrame, temp_cols: Mapping[str, Column]) -> DataFrame:
    """Nest all columns in the ``ROW_COLUMN`` struct to add ``temp_cols`` without name clashes."""
    return docs.select(
        struct("*").alias(ROW_COLUMN), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack(
    packed: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``pack`` and append ``result_cols``.

    A result column replaces any original column with the same name.
    """
    result_cols = result_cols or {}
    names = [
        name
        for name in packed.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    doc_cols = [col(ROW_COLUMN)[name].alias(name) for name in names]
    return packed.select(
        *doc_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def add_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once even if a filter uses it."""
    packed = docs.select(struct("*").alias(ROW_COLUMN), inline(array(struct_col)))
    return unpack(packed, {name: col(name) for name in packed.columns[1:]})


def join_by_document_keys(
    docs: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack ``docs`` and join them to ``lookup`` on ``document_keys``.

    Document text is not shuffled when ``lookup`` is small.
    """
    return lookup_join(pack(docs, document_keys()), lookup, list(document_keys()), how)
