"""Applying a ready-made tokenizer of the ``tokenizers`` library to batches of texts."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from edgeloom.llm.batches import (
    TextBuffer,
    binary_array,
    chunks,
    sizes_to_offsets,
    chunk_ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_CHUNK_BYTES = 1024 * 1024
_CACHE_BYTES = 80 * 1024 * 1024
_BYTES_PER_ENTRY = 120
# The library keeps some hundred bytes for each token of a call.
_BYTES_PER_CALL = 64 * 1024

# Bytes that start no white space; the last four lead U+0085, U+00A0, U+1680, U+2000 and U+3000.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class Tokenizer:
    """Encodes exactly as its ``definition`` does, without special tokens, padding or truncation.

    The string of a special token inside a text is ordinary text. Broadcast an instance to let it
    keep its cache from task to task.
    """

    def __init__(self, name: str, definition: str) -> None:
        self.version = f"{name}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        self._definition = definition
        vocabulary = tokenizers.Tokenizer.from_str(definition).get_vocab()
        self.id_type = np.dtype(
            np.uint16 if max(vocabulary.values()) < 2**16 else np.uint32
        )
        self._works_by_word = _works_by_word(json.loads(definition))
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @classmethod
    def load(cls, file_name: str, folder: str | os.PathLike | None = None) -> Tokenizer:
        """Read a JSON definition from ``folder``, by default the one in ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        state = {
            name: value for name, value in vars(self).items() if name != "_backend"
        }
        return state | {"_cache": {}, "_cached_bytes": 0}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets between the texts. Null is empty."""
        parts = [
            self._encode_chunk(TextBuffer.of(chunk))
            for chunk in chunks(texts, _CHUNK_BYTES)
        ]
        ids, counts = zip(
            (np.empty(0, self.id_type), np.empty(0, np.int64)), *parts, strict=True
        )
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

    def _encode_chunk(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        is_cut = np.zeros(len(texts.data) + 1, bool)
        is_cut[texts.offsets] = True
        if self._works_by_word:
            is_cut[_word_boundaries(texts.data)] = True
        cuts = np.flatnonzero(is_cut)
        pieces = binary_array(texts.data, cuts).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = TextBuffer.of(
            pa.array(self._ids_of(distinct), pa.large_binary()).take(pieces.indices)
        )
        offsets = (
            encoded.offsets[np.searchsorted(cuts, texts.offsets)]
            // self.id_type.itemsize
        )
        return encoded.data.view(self.id_type), np.diff(offsets)

    @cached_property
    def _backend(self) -> tokenizers.Tokenizer:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_str(self._definition)
        backend.encode_special_tokens = True
        backend.no_padding()
        backend.no_truncation()
        return backend

    def _ids_of(self, pieces: Sequence[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        found = list(map(self._cache.get, pieces))
        places = [place for place, ids in enumerate(found) if ids is None]
        new = [pieces[place] for place in places]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        for start, end in chunk_ranges(sizes, _BYTES_PER_CALL):
            encoded = self._encode_each(new[start:end])
            self._cache.update(zip(new[start:end], encoded, strict=True))
            self._cached_bytes += sum(map(len, encoded))
            for place, ids in zip(places[start:end], encoded, strict=True):
                found[place] = ids
        self._cached_bytes += int(sizes.sum()) + _BYTES_PER_ENTRY * len(new)
        return found

    def _encode_each(self, pieces: Sequence[bytes]) -> list[bytes]:
        texts = list(map(bytes.decode, pieces))
        lists = [
            e.ids
            for e in self._backend.encode_batch_fast(texts, add_special_tokens=False)
        ]
        ids = pa.array(lists, pa.large_list(pa.from_numpy_dtype(self.id_type)))
        offsets = (
            sizes_to_offsets(ids.value_lengths().to_numpy()) * self.id_type.itemsize
        )
        packed = binary_array(ids.values.to_numpy().view(np.uint8), offsets)
        return packed.to_numpy(zero_copy_only=False).tolist()


def _works_by_word(definition: dict) -> bool:
    """Whether texts reach the model unchanged, cut by the usual pattern of byte-level BPE."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Places at which that pattern always cuts, so that the pieces can be encoded on their own.

    They lie before a space that a visible character follows, and between a letter and a comma or
    full stop. Most pieces recur, and each is then encoded only once.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    stops = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    before_words = spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]]
    return np.concatenate([before_words, stops[_IS_ASCII_LETTER[data[stops - 1]]]])
