"""Shared tokenizer fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
import tokenizers

from edgeloom.llm.recipes import TOKENIZER_FILE
from edgeloom.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers``."""
    backends = {}

    def encode(text: str | None, file_name: str = TOKENIZER_FILE) -> list[int]:
        if file_name not in backends:
            path = Path(os.environ["TOKENIZER_DIR"], file_name)
            backends[file_name] = tokenizers.Tokenizer.from_file(str(path))
            backends[file_name].encode_special_tokens = True
        return backends[file_name].encode(text or "", add_special_tokens=False).ids

    return encode
