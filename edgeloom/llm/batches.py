"""Array helpers for the work that tasks do on batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Working arrays take ten to thirty times the text that they come from.
CHUNK_BYTES = 4 * 1024 * 1024
# The partial counts that a task holds before it hands them to the shuffle.
COUNT_BYTES = 24 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive parts of these sizes: its part, and its place in it."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each that differs from the one before in some column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges whose ``sizes`` add up to at most ``limit`` plus that of one row."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long = np.flatnonzero(sizes > 8)
    part, place = expand_segments((sizes[long] - 1) // 8)
    span, skipped = long[part], 8 * (place + 1)
    further = (
        eights[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - skipped, 8)]
    )
    np.add.at(
        hashes, span, mix64(further + skipped.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, in a number of passes logarithmic in it."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    part = (width + 1) // 2
    parts = hash_windows(hashes, part)
    shift = width - part
    return mix64(parts[:-shift] * GOLDEN_RATIO_64 + parts[shift:])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The spans between ``offsets`` as Arrow values, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of words. Text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBuffer:
    """Texts as one array of bytes, with the ``offsets`` that separate them. Null is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBuffer:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def words(self) -> WordSpans:
        """What ASCII white space separates."""
        in_word = (self.data != 0x20) & ((self.data - np.uint8(0x09)) > 0x0D - 0x09)
        joined = np.zeros(len(in_word) + 1, bool)
        joined[1:-1] = in_word[:-1] & in_word[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        ends = np.flatnonzero(in_word & ~joined[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))


def chunks(
    batch: Batch, limit: int = CHUNK_BYTES, per_text: int = 0
) -> Iterator[Batch]:
    """Slices of texts, or of rows with a ``text``, that hold about ``limit`` bytes of text.

    Each text counts ``per_text`` bytes more, for work that does not shrink with its length.
    """
    texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in chunk_ranges(sizes + per_text, limit):
        yield batch.slice(start, end - start)
    _release_unused_memory()


def partial_sum_by_key(
    counts: Iterable[pa.Table], limit: int = COUNT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sum the last column by the others, holding about ``limit`` bytes of rows at a time.

    Sums are handed on once they fill half of that room, so a key may come more than once.
    """

    def sums_of(tables: list[pa.Table]) -> pa.Table:
        *keys, count = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([(count, "sum")]).rename_columns(
            {f"{count}_sum": count}
        )

    held, size = [], 0
    for table in counts:
        held.append(table)
        size += table.nbytes
        if size >= limit:
            sums = sums_of(held)
            held, size = [sums], sums.nbytes
            if 2 * size >= limit:
                yield from sums.to_batches()
                held, size = [], 0
    if held:
        yield from sums_of(held).to_batches()
    held.clear()
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and NumPy cannot reuse the pages that Arrow has freed."""
    pa.default_memory_pool().release_unused()
