"""Incrementally maintained token totals by source, language and tokenizer version.

All measures are additive, so each batch of changes is aggregated into one signed delta per group
and added to the previous totals. Cost depends on the batch size and the number of groups, not on
the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    least,
    lit,
    octet_length,
    struct,
)

from edgeloom.errors import MalformedInputError
from edgeloom.functions.constants import lookup_by_name
from edgeloom.llm.batches import chunks
from edgeloom.llm.columns import ROW_COLUMN, unpack
from edgeloom.llm.tokenizer import Tokenizer
from edgeloom.runtime.files import PathLike
from edgeloom.runtime.session import broadcast
from edgeloom.sinks.tables import VersionedTable, write_table

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
# A revision has a before row and an after row, so it can also move a document to another group.
CHANGE_SIGNS = {"insert": 1, "delete": -1, "revised_from": -1, "revised_to": 1}
_SCHEMA = ", ".join(
    [*(f"{key} string" for key in GROUP_KEYS), *(f"{m} bigint" for m in MEASURES)]
)


def token_count(
    spark: SparkSession, tokenizer: Tokenizer, text: Column | str = "text"
) -> Column:
    """Return the untruncated token count of each text, or 0 if it is null or empty."""
    tokenizer_bc = broadcast(spark, tokenizer)

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(tokenizer_bc.value.encode(chunk)[1]) for chunk in chunks(texts)
        ]
        return pa.array(np.concatenate(counts))

    return count(text)


def count_tokens(docs: DataFrame, counters: Mapping[str, Column]) -> DataFrame:
    """Return one row per document and ``tokenizer_version``, with ``n_tokens`` and ``n_bytes``.

    ``counters`` maps each version to its count expression, such as one built by ``token_count``.
    """
    entries = [
        (lit(version), count.cast("bigint")) for version, count in counters.items()
    ]
    counts = create_map(*(part for entry in entries for part in entry))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    # Exploding the map from a separate column would make Spark tokenize every text twice.
    by_version = explode(counts).alias("tokenizer_version", "n_tokens")
    rows = docs.select(
        struct("*").alias(ROW_COLUMN), n_bytes.alias("n_bytes"), by_version
    )
    return unpack(
        rows, {name: col(name) for name in ("tokenizer_version", *MEASURES[1:])}
    )


class TokenLedger:
    """Versioned store of each committed batch's ``delta`` and the resulting ``totals``.

    Commits are atomic. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: PathLike) -> None:
        self._spark = spark
        self._versions = VersionedTable(spark, root)

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch, or return False if its id is already committed.

        Can be used as a ``foreachBatch`` callback. ``changes`` holds ``count_tokens`` rows plus a
        ``change`` column whose values are keys of ``CHANGE_SIGNS``. Rows are not deduplicated.
        A null source or language forms its own group, a null count is treated as 0, and an empty
        batch leaves the totals unchanged.

        A batch is rejected without affecting the totals if its id is below the last committed id,
        if it has an unknown ``change``, or if it removes data that a group does not contain.
        """
        committed = self._versions.committed()
        if batch_id in committed:
            return False
        if batch_id < max(committed, default=0):
            raise MalformedInputError(
                f"batch ids must ascend from 0, and {batch_id} does not"
            )

        sign = lookup_by_name(col("change"), CHANGE_SIGNS, "bigint")
        amounts = [lit(1), *(coalesce(name, lit(0)) for name in MEASURES[1:])]
        signed = [
            F.sum(sign * a).alias(name)
            for name, a in zip(MEASURES, amounts, strict=True)
        ]
        agg_df = changes.groupBy(*GROUP_KEYS).agg(
            *signed, count_if(sign.isNull()).alias("unknown")
        )
        with self._versions.writing(batch_id) as batch_dir:
            delta = write_table(agg_df, batch_dir / "delta")
            if not delta.filter(col("unknown") > 0).isEmpty():
                raise MalformedInputError(
                    f"batch {batch_id} has a change other than {[*CHANGE_SIGNS]}"
                )
            merged = self.totals().unionByName(delta.drop("unknown"))
            sums = merged.groupBy(*GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in MEASURES)
            )
            has_nonzero_measure = reduce(or_, (col(name) != 0 for name in MEASURES))
            totals = write_table(sums.filter(has_nonzero_measure), batch_dir / "totals")
            if not totals.filter(
                (least(*MEASURES) < 0) | (col("n_docs") == 0)
            ).isEmpty():
                raise MalformedInputError(
                    f"batch {batch_id} removes what was never inserted"
                )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``MEASURES`` for each non-empty group as of batch ``as_of`` (default: latest)."""
        committed = self._versions.committed()
        batch_ids = [
            batch_id for batch_id in committed if as_of is None or batch_id <= as_of
        ]
        paths = [
            (committed[batch_id] / "totals").for_reading for batch_id in batch_ids[-1:]
        ]
        return self._spark.read.schema(_SCHEMA).parquet(*paths)
