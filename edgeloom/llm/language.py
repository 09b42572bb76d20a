"""Word-based language identification with backoff to progressively shorter character n-grams.

For a word in any language's vocabulary, the cost in each language is its negative log relative
frequency. An out-of-vocabulary word gets the mean cost of its longest in-vocabulary n-grams.
A feature missing from a language incurs a fixed penalty, and the lowest-cost language is predicted
(Jauhiainen et al., "HeLI, a word-based backoff method", 2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, when

from edgeloom.llm.batches import (
    TextBuffer,
    partial_sum_by_key,
    chunks,
    expand_segments,
    hash_spans,
    sizes_to_offsets,
)
from edgeloom.llm.columns import add_fields
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import store
from edgeloom.runtime.session import broadcast

UNDETERMINED = "und"
_WHOLE_WORD_ORDER = 0
# Longer words, as found in scripts without spaces, are represented only by their n-grams.
_MAX_WORD_LENGTH = 48
# An unseen feature is treated as this many times rarer than one seen once in the largest language.
_UNSEEN_DISCOUNT = 10


@dataclass(frozen=True)
class PaddedWords:
    """Space-padded words as bytes, character byte offsets and each word's first character index."""

    data: np.ndarray
    characters: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> PaddedWords:
        padded = TextBuffer.of(
            pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
        )
        is_char_start = (padded.data & 0xC0) != 0x80
        char_offsets = np.append(np.flatnonzero(is_char_start), len(padded.data))
        return cls(
            padded.data, char_offsets, np.searchsorted(char_offsets, padded.offsets)
        )

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each feature of ``order``, excluding space unigrams."""
        starts = self.firsts[word_ids]
        ends = self.firsts[word_ids + 1]
        if order == _WHOLE_WORD_ORDER:
            is_short = ends - starts <= _MAX_WORD_LENGTH + 2
            word_ids = word_ids[is_short]
            starts = starts[is_short]
            ends = ends[is_short]
        else:
            if order == 1:
                starts, ends = starts + 1, ends - 1
            word_idx, position = expand_segments(
                np.maximum(ends - starts - order + 1, 0)
            )
            word_ids = word_ids[word_idx]
            starts = starts[word_idx] + position
            ends = starts + order
        return word_ids, hash_spans(
            self.data, self.characters[starts], self.characters[ends]
        )


@dataclass(frozen=True)
class NgramFeatures:
    """Sparse feature table for one order, with an entry per language in which a feature occurs.

    An entry's gain is the unseen-feature penalty minus the feature's cost in that language.
    """

    hashes: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> NgramFeatures:
        order = np.lexsort((languages, hashes))
        unique_hashes, sizes = np.unique(hashes, return_counts=True)
        return cls(
            pd.Index(unique_hashes),
            sizes_to_offsets(sizes),
            languages[order],
            gains[order],
        )

    def add_mean_gains(
        self, gains: np.ndarray, word_ids: np.ndarray, hashes: np.ndarray
    ) -> None:
        """Add the mean gains of each word's in-vocabulary features to ``gains`` in place."""
        feature_ids = self.hashes.get_indexer(hashes)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_idx, position = expand_segments(
            self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        )
        entries = self.offsets[feature_ids][match_idx] + position
        rows = word_ids[match_idx]
        flat_idx = rows * gains.shape[1] + self.languages[entries]
        np.add.at(
            gains.reshape(-1),
            flat_idx,
            self.gains[entries] / np.bincount(word_ids)[rows],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language ID model with ``languages`` by descending training size and features by order."""

    languages: tuple[str, ...]
    features: dict[int, NgramFeatures]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        rows, codes, vocabulary = _tokenize_words(texts)
        n_words = np.bincount(rows, minlength=len(texts))
        best_lang = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages and len(rows):
            gains = self._word_gains(vocabulary)
            totals = np.array(
                [
                    np.bincount(rows, lang_gains[codes], len(texts))
                    for lang_gains in gains.T
                ]
            )
            posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
            n_known_words = np.bincount(rows, gains.any(axis=1)[codes], len(texts))
            best_lang = np.where(n_words > 0, totals.argmax(axis=0), best_lang)
            score = posterior * n_known_words / np.maximum(n_words, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_lang)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        gains = np.zeros((len(vocabulary), len(self.languages)))
        padded_words = PaddedWords.of(vocabulary)
        for order in sorted(
            self.features, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            unscored_ids = np.flatnonzero(~gains.any(axis=1))
            self.features[order].add_mean_gains(
                gains, *padded_words.features(unscored_ids, order)
            )
        return gains


def train_language_model(
    docs: DataFrame, max_order: int = 5, max_features: int = 1_000_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of each full ``text``, grouped by ``lang``.

    The model is broadcast to every executor, so it is capped at ``max_features``. Each language
    and order gets an equal quota, filled with its most frequent features. Rarer words back off to
    their n-grams. Rows with no language or no letters are ignored, and rows are not deduplicated.
    """
    word_counts = store(_word_counts(docs.where(col("lang").isNotNull())))
    ngrams = _feature_counts(word_counts, range(1, max_order + 1)).groupBy(
        "lang", "order", "feature"
    )
    # Word counts are already aggregated per language, so only the n-grams need another shuffle.
    word_features = _feature_counts(word_counts, [_WHOLE_WORD_ORDER])
    counts = store(word_features.unionByName(ngrams.agg(F.sum("seen").alias("seen"))))

    group_keys = ["lang", "order"]
    histogram = store(counts.groupBy(*group_keys, "seen").count())
    quota = max_features // max(histogram.select(*group_keys).distinct().count(), 1)
    running_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy(desc("seen"))
    )
    cutoffs = (
        histogram.withColumn("fits", running_count <= quota)
        .groupBy(*group_keys)
        .agg(
            F.min(when(col("fits"), col("seen"))).alias("least"),
            F.sum(col("seen") * col("count")).alias("total"),
        )
    )
    top_features = lookup_join(counts, cutoffs, group_keys, "inner").where(
        col("seen") >= col("least")
    )
    return _build_model(top_features.drop("least").toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based only on each row's full ``text``.

    The score is the language's posterior times the fraction of words with any known feature.
    Ties go to the language with more training text, so an unknown script gets the largest language
    with score 0. Texts that are null or have no letters get ``UNDETERMINED`` with score 0, as do
    all texts if the model is empty. Returns one row per input row and requires no shuffle.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_model.value.predict(chunk) for chunk in chunks(texts)]
        )

    return add_fields(docs, predict("text"))


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and dictionary code, along with the vocabulary.

    Words are lowercased runs of letters. Texts are split on whitespace first so that the regular
    expressions run only on distinct tokens.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded_tokens = tokens.flatten().dictionary_encode()
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\p{L}\p{M}]+"
    )
    is_word = pc.match_substring_regex(subtokens.flatten(), r"\p{L}")
    words = subtokens.flatten().filter(is_word).dictionary_encode()
    parent_idx = subtokens.value_parent_indices().filter(is_word).to_numpy()
    words_per_token = np.bincount(parent_idx, minlength=len(subtokens))

    token_codes = encoded_tokens.indices.to_numpy()
    token_idx, position = expand_segments(words_per_token[token_codes])
    codes = words.indices.to_numpy()[
        sizes_to_offsets(words_per_token)[token_codes[token_idx]] + position
    ]
    return tokens.value_parent_indices().to_numpy()[token_idx], codes, words.dictionary


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``seen``) of each ``word`` per ``lang``."""

    def count_words(chunk: pa.RecordBatch) -> pa.Table:
        rows, codes, vocabulary = _tokenize_words(chunk["text"])
        langs = chunk["lang"].dictionary_encode()
        pair_counts = pc.value_counts(
            langs.indices.to_numpy().astype(np.int64)[rows] << 32 | codes
        )
        lang, word = np.divmod(pair_counts.field("values").to_numpy(), 1 << 32)
        columns = [
            langs.dictionary.take(lang),
            vocabulary.take(word),
            pair_counts.field("counts"),
        ]
        return pa.table(columns, ["lang", "word", "seen"])

    partial_counts = docs.select("lang", "text").mapInArrow(
        lambda batches: partial_sum_by_key(
            count_words(chunk) for batch in batches for chunk in chunks(batch)
        ),
        "lang string, word string, seen bigint",
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("seen").alias("seen"))


def _feature_counts(word_counts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Compute partial counts (``seen``) of each hashed ``feature`` per ``lang`` and ``order``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in (chunk for batch in batches for chunk in chunks(batch)):
            padded_words = PaddedWords.of(chunk["text"])
            langs = chunk["lang"].dictionary_encode()
            codes = langs.indices.to_numpy()
            counts = chunk["seen"].to_numpy()
            for (code, lang), order in product(enumerate(langs.dictionary), orders):
                word_ids, hashes = padded_words.features(
                    np.flatnonzero(codes == code), order
                )
                feature_ids, features = pd.factorize(hashes.view(np.int64))
                sums = np.bincount(feature_ids, counts[word_ids]).astype(np.int64)
                key_cols = [pa.repeat(value, len(features)) for value in (lang, order)]
                yield pa.table(
                    [*key_cols, features, sums], ["lang", "order", "feature", "seen"]
                )

    return word_counts.withColumnRenamed("word", "text").mapInArrow(
        lambda batches: partial_sum_by_key(count_features(batches)),
        "lang string, order bigint, feature bigint, seen bigint",
    )


def _build_model(table: pa.Table) -> LanguageModel:
    if not len(table):
        return LanguageModel((), {})
    lang_sizes = table.group_by("lang").aggregate([("total", "max")])
    labels = lang_sizes.sort_by([("total_max", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    lang_ids = pc.index_in(table["lang"], labels.combine_chunks()).to_numpy()
    orders, counts, totals = (
        table[name].to_numpy() for name in ("order", "seen", "total")
    )
    gains = np.log(counts / totals) + math.log(_UNSEEN_DISCOUNT * totals.max())
    hashes = table["feature"].to_numpy().view(np.uint64)
    features_by_order = {
        order: NgramFeatures.of(
            *(column[orders == order] for column in (hashes, lang_ids, gains))
        )
        for order in np.unique(orders).tolist()
    }
    return LanguageModel(tuple(labels.to_pylist()), features_by_order)
