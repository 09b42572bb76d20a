"""Isolate the few hot or duplicate keys that need more expensive processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from edgeloom.operators.joins import LookupTable, lookup_join
from edgeloom.runtime.session import rows_per_group

_SAMPLES_PER_HOT_KEY = 50
_SEED = 29


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_key_hash")


class KeyProfile:
    """Single-pass table profile: hashes of its ``hot_keys`` and an estimated ``total`` row count.

    A key is hot if its row count, estimated from a sample, exceeds ``rows_per_group``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        fraction = min(_SAMPLES_PER_HOT_KEY / rows_per_group(df.sparkSession), 1.0)
        key_counts = (
            df.select(*keys).sample(fraction, _SEED).groupBy(_key_hash(keys)).count()
        )
        observation = Observation()
        key_counts = key_counts.observe(observation, F.sum("count").alias("rows"))
        is_hot = col("count") > fraction * rows_per_group(df.sparkSession)
        self.hot_keys = LookupTable(key_counts.filter(is_hot).drop("count"))
        self.total = round((observation.get["rows"] or 0) / fraction)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], profile: KeyProfile | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot and hot rows. The latter is ``None`` if there are no hot keys.

    Passing a ``profile`` of the same keys saves a scan. It only affects how keys are routed: every
    row ends up in exactly one of the two outputs, along with all other rows for its key.
    """
    hot_keys = (profile or KeyProfile(df, keys)).hot_keys
    if hot_keys.is_empty:
        return df, None
    non_hot, hot = (
        hot_keys.join_to(df.select("*", _key_hash(keys)), "_key_hash", how).drop(
            "_key_hash"
        )
        for how in ("left_anti", "left_semi")
    )
    return non_hot, hot


def flag_possible_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``may_repeat``, which is true for duplicate ``keys`` and for rare hash collisions.

    Only key hashes are shuffled, and the expensive exact check that follows sees few rows.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    flags = hashed.groupBy("_key_hash").agg((count("*") > 1).alias("may_repeat"))
    return lookup_join(hashed, flags.filter("may_repeat"), "_key_hash").drop(
        "_key_hash"
    )
