"""64-bit SimHash fingerprints and a similarity join on their Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    explode,
    expr,
    posexplode,
    transform,
)

from edgeloom.functions.constants import constant
from edgeloom.operators.joins import lookup_join

BITS = 64


def simhash(feature: str, weight: str) -> Column:
    """Aggregate hashed features into a fingerprint, setting each bit by weighted majority vote."""
    bit_exprs = (
        f"if(2 * sum({weight} * getbit({feature}, {bit})) > sum({weight}), 1L << {bit}, 0L)"
        for bit in range(BITS)
    )
    return expr(" | ".join(bit_exprs))


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``n_blocks``. Two that differ in at most ``radius`` bits must differ
    in at most ``radius // n_blocks`` bits of some block. Enumerating every such variant of the
    indexed side's blocks turns the search into an equi-join with no false negatives.
    """

    radius: int = 14
    n_blocks: int = 5

    def __post_init__(self) -> None:
        if not (2 <= self.n_blocks <= BITS and 0 <= self.radius <= BITS):
            raise ValueError(
                f"blocks must number 2 to {BITS}, and the radius be 0 to {BITS}"
            )

    def join(
        self, probes: DataFrame, indexed: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Join rows whose ``fingerprint`` values are within the Hamming radius.

        Rows must also match on ``join_keys``. Each pair is returned once, with its distance in
        the ``hamming`` column.
        """
        max_flips = self.radius // self.n_blocks
        bounds = [BITS * n // self.n_blocks for n in range(self.n_blocks + 1)]
        blocks = [range(low, high) for low, high in pairwise(bounds)]
        masks = constant([_bit_mask(bits) for bits in blocks], "array<bigint>")
        flip_masks = [
            [
                _bit_mask(subset)
                for n in range(max_flips + 1)
                for subset in combinations(bits, n)
            ]
            for bits in blocks
        ]

        def explode_blocks(df: DataFrame) -> DataFrame:
            values = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
            return df.select("*", posexplode(values).alias("block", "value"))

        block_flips = constant(flip_masks, "array<array<bigint>>")[col("block")]
        variant = explode(
            transform(block_flips, lambda flip: flip.bitwiseXOR(col("value")))
        )
        index = explode_blocks(indexed).withColumn("value", variant)
        index = index.withColumnRenamed("fingerprint", "indexed")
        pairs = lookup_join(
            explode_blocks(probes), index, [*join_keys, "block", "value"], "inner"
        )

        diff = col("fingerprint").bitwiseXOR(col("indexed"))
        is_match = transform(
            masks, lambda mask: bit_count(mask.bitwiseAND(diff)) <= max_flips
        )
        is_first_match = array_position(is_match, True) == col("block") + 1
        matches = pairs.withColumn("hamming", bit_count(diff))
        matches = matches.filter((col("hamming") <= self.radius) & is_first_match)
        return matches.drop("block", "value", "fingerprint", "indexed")


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
