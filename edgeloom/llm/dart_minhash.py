"""Vectorized weighted word shingling, DartMinHash signatures and exact Jaccard similarity.

Each element has a weight-rank plane, on which hashing generates points (darts) at a rate of one
per unit area. A dart hits a weighted set if it lies below the weight of its element. Each dart is
assigned to one signature coordinate, which keeps the dart with the minimum rank. Two sets then
agree on a coordinate with probability equal to their weighted Jaccard similarity. Only the
lowest-ranked darts matter, so a signature of k coordinates over n elements costs O(k log k + n)
rather than O(kn) (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from edgeloom.llm.batches import (
    GOLDEN_RATIO_64,
    TextBuffer,
    expand_segments,
    hash_spans,
    hash_windows,
    mix64,
    is_run_start,
)

# CDF of Poisson(1), scaled to the 64-bit hash range.
_POISSON_CDF = np.array(
    [
        int(p * 2**64)
        for p in accumulate(1 / (math.e * math.factorial(n)) for n in range(16))
    ],
    np.uint64,
)
_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class WeightedSets:
    """``n_sets`` sparse vectors in COO format, as (row, element, positive weight) entries."""

    n_sets: int
    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> WeightedSets:
        """Build each text's set of lowercase ``width``-word shingles, weighted by frequency.

        A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
        """
        lowercased = TextBuffer.of(pc.utf8_lower(texts))
        words = lowercased.words()
        hashes = hash_spans(lowercased.data, words.starts, words.ends)
        word_counts = words.counts
        pad_sizes = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_sizes), 0)
        text_idx = np.repeat(np.arange(len(texts)), word_counts + pad_sizes)
        windows = hash_windows(padded, width)
        in_same_text = text_idx[: len(windows)] == text_idx[width - 1 :]
        rows = text_idx[width - 1 :][in_same_text]
        shingles = windows[in_same_text]

        order = np.argsort(_derive_hashes(shingles, rows))
        run_starts = np.flatnonzero(is_run_start(rows[order], shingles[order]))
        weights = np.diff(run_starts, append=len(order))
        return cls(
            len(texts), rows[order[run_starts]], shingles[order[run_starts]], weights
        )

    @property
    def masses(self) -> np.ndarray:
        return np.bincount(self.rows, self.weights, self.n_sets)

    def signatures(self, length: int, seed: int = 0) -> np.ndarray:
        """Return one row of ``length`` dart fingerprints per set, or zeros for an empty set.

        The weight axis is split into strips of doubling width, and each strip is split along the
        rank axis into unit-area cells. Darts are generated up to a rank limit that is likely to
        fill every coordinate. Sets with incomplete signatures are retried with the limit doubled.
        """
        entry, strip = expand_segments(
            np.ceil(np.log2(1 + self.weights)).astype(np.int64)
        )
        rows, width = self.rows[entry], np.exp2(strip)
        keys = _derive_hashes(
            self.elements[entry] ^ mix64(np.array([seed % 2**64], np.uint64)), strip
        )
        coverage = (self.weights[entry] + 1) / width - 1

        total_weights = self.masses
        n_darts = length * (math.log(length) + 2)
        min_ranks = np.full(self.n_sets * length, np.inf)
        signatures = np.zeros(self.n_sets * length, np.uint64)
        while len(rows):
            rank_limit = n_darts / total_weights[rows] * width
            region, cell = expand_segments(np.ceil(rank_limit).astype(np.int64))
            cell_keys = _derive_hashes(keys[region], cell)
            cell_idx, dart_idx = expand_segments(
                np.searchsorted(_POISSON_CDF, cell_keys)
            )
            darts = _derive_hashes(cell_keys[cell_idx], dart_idx)
            region = region[cell_idx]
            rank_pos = cell[cell_idx] + (darts >> 32) / 2**32
            weight_pos = (darts & 0xFFFFFFFF) / 2**32

            hits = np.flatnonzero(
                (rank_pos < rank_limit[region]) & (weight_pos < coverage[region])
            )
            fingerprints = mix64(darts[hits])
            ranks = rank_pos[hits] / width[region[hits]]
            slots = rows[region[hits]] * length + (
                fingerprints % np.uint64(length)
            ).astype(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            is_min_rank = ranks == min_ranks[slots]
            signatures[slots[is_min_rank]] = fingerprints[is_min_rank]

            retry = np.isinf(min_ranks).reshape(-1, length).any(axis=1)[rows]
            rows = rows[retry]
            width = width[retry]
            keys = keys[retry]
            coverage = coverage[retry]
            n_darts *= 2
        return signatures.reshape(-1, length)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand to unweighted sets, returning a row index and hash for each unit of weight.

        The expansion preserves Jaccard similarity. Weights must be integers.
        """
        entry, occurrence = expand_segments(self.weights)
        return self.rows[entry], _derive_hashes(self.elements[entry], occurrence)

    def similarities(self) -> np.ndarray:
        """Compute exact pairwise weighted Jaccard similarities. Weights must be integers."""
        rows, unit_hashes = self.units()
        order = np.argsort(unit_hashes)
        is_start = is_run_start(unit_hashes[order])
        is_shared = ~(is_start & np.roll(is_start, -1))
        rows = rows[order[is_shared]]
        columns = np.cumsum(is_start[is_shared]) - 1

        overlaps = np.zeros((self.n_sets, self.n_sets))
        chunk_starts = np.flatnonzero(is_run_start(columns // _COLUMNS_PER_CHUNK))
        for start, end in pairwise([*chunk_starts, len(columns)]):
            incidence = np.zeros(
                (self.n_sets, columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - columns[start]] = 1
            overlaps += incidence @ incidence.T
        overlaps /= np.maximum(np.add.outer(self.masses, self.masses) - overlaps, 1)
        np.fill_diagonal(overlaps, 1)
        return overlaps


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates, salted by position so keys differ by band."""
    salted = _derive_hashes(signatures, np.arange(signatures.shape[1]))
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def _derive_hashes(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash for each (key, salt) pair."""
    return mix64(keys + (salts + 1).astype(np.uint64) * GOLDEN_RATIO_64)
