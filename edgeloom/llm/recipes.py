"""Configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from edgeloom.llm.mixing import Level, Recipe
from edgeloom.llm.token_files import SequenceFormat

SEED = 2024
N_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCES = SequenceFormat(end_id=2, sequence_length=2048)
MIN_LANGUAGE_SCORE = 0.5

# Sources grouped by domain. Unlisted sources are assigned to the "unknown" domain.
DOMAINS = {
    "web": [f"src{n}" for n in range(10)],
    "books": [f"src{n}" for n in range(10, 15)],
    "science": [f"src{n}" for n in range(15, 20)],
}

MIXTURE = Recipe(
    levels=(
        Level("source", {"web": 5, "books": 3, "science": 2}, groups=DOMAINS),
        Level("lang", {"en": 3}),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=SEED,
)
