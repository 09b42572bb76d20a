"""Split texts into super-k-mers and find duplicate windows within each bucket.

The minimiser of a word window is the smallest hash among its short n-grams. Identical windows
have the same minimiser and so land in the same bucket. Adjacent windows usually share a minimiser,
so a run of them (a super-k-mer) is shuffled as a single string instead of one string per window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from edgeloom.llm.batches import (
    TextBuffer,
    WordSpans,
    binary_array,
    expand_segments,
    hash_spans,
    hash_windows,
    mix64,
    is_run_start,
)

PLACE = ("doc_key", "text_hash", "start", "n_windows")
RUN_SCHEMA = ", ".join(f"{name} bigint" for name in PLACE)
BLOCK_SCHEMA = "bucket int, places binary, strings binary"
_DOC_KEY, _TEXT_HASH, _START, _N_WINDOWS = range(len(PLACE))
_MINIMISER_WORDS = 4
_ZSTD_LEVEL = 5
_DICTIONARY_BYTES = 512 * 1024


@dataclass(frozen=True)
class SuperKmers:
    """Runs of consecutive windows, each with a position (the ``PLACE`` fields) and a string."""

    places: np.ndarray
    strings: pa.Array

    @classmethod
    def concatenate(cls, parts: list[SuperKmers]) -> SuperKmers:
        strings = pa.concat_arrays([part.strings for part in parts])
        return cls(np.concatenate([part.places for part in parts]), strings)

    def take(self, indices: np.ndarray) -> SuperKmers:
        return SuperKmers(self.places[indices], self.strings.take(indices))

    def split_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of first occurrences, in corpus order, and of later duplicates.

        A duplicate with the same position as its first occurrence is excluded from both.
        """
        order = np.lexsort(self.places.T[_START::-1])
        codes = self.strings.dictionary_encode().indices.to_numpy()
        first_occurrence = order[np.unique(codes[order], return_index=True)[1]][codes]
        is_duplicate = (self.places != self.places[first_occurrence]).any(axis=1)
        return order[first_occurrence[order] == order], np.flatnonzero(is_duplicate)


@dataclass(frozen=True)
class Partitioner:
    """Assigns each window of ``width`` words to one of ``n_buckets``, based only on its words.

    Windows with a ``hot`` minimiser are partitioned by their own hash instead, to reduce skew.
    A zstd ``dictionary`` keeps blocks small even when there are many buckets and each block holds
    only a few strings.
    """

    width: int
    n_buckets: int = 1
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    dictionary: bytes = b""

    @property
    def expansion(self) -> float:
        """Expected ratio of super-k-mer size to input size for typical text."""
        n_ngrams = max(self.width - _MINIMISER_WORDS, 0) + 1
        return 1 + 2 * (self.width - 1) / (n_ngrams + 1)

    def cut(self, docs: pa.RecordBatch) -> tuple[SuperKmers, np.ndarray]:
        """Split documents into super-k-mers and return them with their partition keys."""
        texts = TextBuffer.of(docs["text"])
        words = texts.words()
        hashes = hash_spans(texts.data, words.starts, words.ends)
        rows, starts = expand_segments(np.maximum(words.counts - self.width + 1, 0))
        first_words = words.offsets[rows] + starts

        gram_len = min(_MINIMISER_WORDS, self.width)
        keys = _sliding_min(hash_windows(hashes, gram_len), self.width - gram_len + 1)[
            first_words
        ]
        if (is_hot := np.isin(keys, self.hot)).any():
            keys[is_hot] = hash_windows(hashes, self.width)[first_words[is_hot]]

        runs = np.flatnonzero(is_run_start(rows, keys))
        lengths = np.diff(runs, append=len(rows))
        doc_keys = [docs[name].to_numpy()[rows[runs]] for name in PLACE[:_START]]
        begins = words.starts[first_words[runs]].tolist()
        ends = words.ends[first_words[runs] + lengths + self.width - 2].tolist()
        raw = texts.data.tobytes()
        strings = pa.array(
            [raw[a:b] for a, b in zip(begins, ends, strict=True)], pa.large_binary()
        )
        return (
            SuperKmers(np.column_stack([*doc_keys, starts[runs], lengths]), strings),
            keys[runs],
        )

    def blocks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Build one compressed block of super-k-mers per destination bucket.

        Every window of a duplicate string is itself a duplicate, so only its position is shuffled.
        It is partitioned by document key, so that even a passage found in a third of all documents
        does not skew any one bucket.
        """
        kmers, keys = self.cut(docs)
        firsts, dupes = kmers.split_copies()
        empty = binary_array(np.empty(0, np.uint8), np.zeros(len(dupes) + 1))
        rows = SuperKmers.concatenate(
            [kmers.take(firsts), SuperKmers(kmers.places[dupes], empty)]
        )
        keys = np.concatenate(
            [keys[firsts], kmers.places[dupes, _DOC_KEY].astype(np.uint64)]
        )
        buckets = (mix64(keys) % np.uint64(self.n_buckets)).astype(np.int32)

        order = np.argsort(buckets, kind="stable")
        rows, buckets = rows.take(order), buckets[order]
        strings = TextBuffer.of(rows.strings)
        positions = np.column_stack([rows.places, strings.sizes])
        bounds = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(_ZSTD_LEVEL, dictionary).compress

        def pack_blocks(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                [compress(data[a:b].tobytes()) for a, b in pairwise(offsets)], "binary"
            )

        packed = pack_blocks(positions, bounds), pack_blocks(
            strings.data, strings.offsets[bounds]
        )
        return pa.record_batch(
            [buckets[bounds[:-1]], *packed], ["bucket", "places", "strings"]
        )

    def repeated_runs(
        self, blocks: Iterable[pa.RecordBatch], limit: int
    ) -> Iterator[np.ndarray]:
        """Yield the positions of all windows in one bucket that also occur earlier.

        Buffered strings are deduplicated whenever their total size exceeds ``limit`` bytes.
        """
        buffer, buffered_bytes = [], 0
        for batch in blocks:
            kmers = _decompress(batch, self.dictionary)
            is_empty = TextBuffer.of(kmers.strings).sizes == 0
            yield kmers.places[is_empty]
            buffer.append(kmers.take(np.flatnonzero(~is_empty)))
            if (buffered_bytes := buffered_bytes + kmers.strings.nbytes) > limit:
                yield _deduplicate_super_kmers(buffer)
                buffered_bytes = buffer[0].strings.nbytes
                limit = max(limit, 2 * buffered_bytes)
        yield _deduplicate_super_kmers(buffer)
        yield self._repeated_windows(buffer[0])

    def _repeated_windows(self, kmers: SuperKmers) -> np.ndarray:
        """Return the positions of duplicate window runs, excluding first occurrences.

        ``kmers`` must be in corpus order. Windows with a unique hash are skipped; the remaining
        candidates are sorted by their actual words to rule out hash collisions.
        """
        strings = TextBuffer.of(kmers.strings)
        words = strings.words()
        codes = _word_codes(strings, words)
        rows, window_offsets = expand_segments(kmers.places[:, _N_WINDOWS])
        starts = words.offsets[rows] + window_offsets

        hashes = hash_windows(mix64(codes.astype(np.uint64)), self.width)[starts]
        order = np.argsort(hashes)
        is_new_hash = is_run_start(hashes[order])
        candidates = np.sort(order[~(is_new_hash & np.roll(is_new_hash, -1))])
        if not len(candidates):
            return kmers.places[:0]
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.width)[
            starts[candidates]
        ]
        sort_keys = (
            np.ascontiguousarray(windows)
            .view(f"V{codes.itemsize * self.width}")
            .ravel()
        )
        dupes = np.delete(candidates, np.unique(sort_keys, return_index=True)[1])

        runs = np.flatnonzero(is_run_start(rows[dupes], dupes - np.arange(len(dupes))))
        positions = kmers.places[rows[dupes[runs]]]
        positions[:, _START] += window_offsets[dupes[runs]]
        positions[:, _N_WINDOWS] = np.diff(runs, append=len(dupes))
        return positions


def train_zstd_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary on ``samples``, returning empty bytes if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=6)
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_width = (width + 1) // 2
    minima = _sliding_min(values, half_width)
    shift = width - half_width
    return np.minimum(minima[:-shift], minima[shift:])


def _word_codes(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Dictionary-encode the words, giving each distinct word its own integer code."""
    if not len(words.starts):
        return np.empty(0, np.int32)
    words_and_gaps = binary_array(
        texts.data, np.column_stack([words.starts, words.ends]).ravel()
    )
    only_words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return only_words.dictionary_encode().indices.to_numpy()


def _decompress(blocks: pa.RecordBatch, dictionary: bytes) -> SuperKmers:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    positions, strings = (
        b"".join(map(decompress, blocks[name].to_pylist()))
        for name in ("places", "strings")
    )
    positions = np.frombuffer(positions, np.int64).reshape(-1, len(PLACE) + 1)
    offsets = np.concatenate([[0], np.cumsum(positions[:, -1])])
    return SuperKmers(
        positions[:, :-1], binary_array(np.frombuffer(strings, np.uint8), offsets)
    )


def _deduplicate_super_kmers(buffer: list[SuperKmers]) -> np.ndarray:
    """Compact ``buffer`` in place to one deduplicated part and return the duplicates' positions."""
    combined = SuperKmers.concatenate(buffer)
    firsts, dupes = combined.split_copies()
    buffer[:] = [combined.take(firsts)]
    return combined.places[dupes]
