"""Document quality classifier: a linear SVM over naive Bayes features (NBSVM).

A text is represented by binary hashed n-gram features. Each is scaled by the log ratio of its
counts in good and bad documents (Wang and Manning, "Baselines and bigrams", 2012), and a hinge-loss
model is fitted by dual coordinate descent (Hsieh et al., 2008). The counts cover every labelled
document. The solver is sequential, so it runs on a sample limited by ``max_rows`` and
``max_entries``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from edgeloom.llm.batches import (
    TextBuffer,
    chunks,
    expand_segments,
    hash_spans,
    hash_windows,
    mix64,
    is_run_start,
)
from edgeloom.llm.columns import add_fields
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.session import broadcast

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
# Binary features cannot distinguish a line from fifty copies of it, so the first few features
# indicate that at least 5%, 10%, 15%, ... of a text's bigrams repeat an earlier bigram.
_REPEAT_STEPS = 20
_CHUNK_BYTES = 512 * 1024
# A text with a margin of +1 scores 0.88.
_SIGMOID_SCALE = 2.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ``ratios`` with the SVM's ``weights`` and ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        rows, features = extract_binary_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(rows, values * values, len(texts)))
        dot_products = np.bincount(rows, values * self.weights[features], len(texts))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_entries: int = 12_000_000,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    The SVM is fitted on a seeded sample limited to ``max_rows`` documents and an expected
    ``max_entries`` feature entries, at eight bytes each. Null labels are ignored, a document with
    both labels counts as good, and duplicate documents count each time. With a single class the
    model favours that class, and with no labels it scores everything 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label")
    )
    labelled = lookup_join(docs.select("doc_id", "text"), doc_labels, "doc_id", "inner")

    schema = "cell bigint, seen bigint"
    partial_counts = labelled.select("label", "text").mapInArrow(
        _count_features, schema
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros((2, N_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    ratios = log_count_ratios(*counts).astype(np.float32)

    sample_size = min(
        max_rows, int(max_entries * labelled.count() / max(counts.sum(), 1))
    )
    rows, signs = _sample_training_set(labelled, max(sample_size, 1), seed)
    weights, bias = fit_linear_svm(
        [(row, _l2_normalize(ratios[row])) for row in rows], signs, N_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted``: 1 if ``score >= 0.5``.

    The score increases with the margin and is not a calibrated probability. Null or empty text has
    no features and is scored on the bias alone. Returns one row per input row, without a shuffle.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("score double, predicted int")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.concatenate(
            [broadcast_model.value.margins(c) for c in chunks(texts, _CHUNK_BYTES)]
        )
        scores = (1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2
        fields = [scores, (scores >= 0.5).astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["score", "predicted"])

    return add_fields(docs, score("text"))


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature) pairs for word unigrams, bigrams and byte trigrams."""
    texts = TextBuffer.of(texts)
    words = texts.words()
    rows = np.repeat(np.arange(len(texts)), words.counts)
    unigrams = hash_spans(texts.data, words.starts, words.ends)
    same_row = rows[1:] == rows[:-1]
    bigram_rows = rows[1:][same_row]
    bigrams = hash_windows(unigrams, 2)[same_row]

    byte_rows = np.repeat(np.arange(len(texts)), texts.sizes)
    data = texts.data.astype(np.int64)
    packed = byte_rows[2:] << 24 | data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    trigram_rows, trigrams = np.divmod(
        _distinct(packed[byte_rows[2:] == byte_rows[:-2]]), 1 << 24
    )

    def pack_entries(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        features = (hashes % np.uint64(N_FEATURES - _REPEAT_STEPS)).astype(np.int64)
        return row_indices << FEATURE_BITS | (_REPEAT_STEPS + features)

    n_bigrams = np.bincount(bigram_rows, minlength=len(texts))
    distinct_bigram_rows = (
        _distinct(bigram_rows << 40 | (bigrams >> 24).astype(np.int64)) >> 40
    )
    n_repeats = n_bigrams - np.bincount(distinct_bigram_rows, minlength=len(texts))
    repeat_rows, repeat_features = expand_segments(
        _REPEAT_STEPS * n_repeats // np.maximum(n_bigrams, 1)
    )
    entries = [
        pack_entries(rows, unigrams),
        pack_entries(bigram_rows, bigrams),
        pack_entries(trigram_rows, mix64(trigrams.astype(np.uint64))),
        repeat_rows << FEATURE_BITS | repeat_features,
    ]
    return np.divmod(_distinct(np.concatenate(entries)), N_FEATURES)


def log_count_ratios(
    bad: np.ndarray, good: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in good versus bad documents.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of zero.
    """
    if not (bad.any() and good.any()):
        return np.zeros(len(good))
    prior = 2 * smoothing / (bad.sum() + good.sum())
    return np.log((good / good.sum() + prior) / (bad / bad.sum() + prior))


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: Sequence[int],
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus ``cost`` times the hinge loss.

    ``rows`` holds each example's feature indices and values. Each step solves the dual exactly for
    one example. Examples at a bound are skipped until the others have converged (shrinking).
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(max_epochs):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = signs[i] * (dual - duals[i])
                weights[features] += step * values
                bias, duals[i], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
                updated.append(i)
        if max_violation < tolerance and len(active) == len(rows):
            break
        active = range(len(rows)) if max_violation < tolerance else updated
    return weights, bias


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.linalg.norm(values) or 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's document frequencies by ``cell``, the flat (label, feature) index."""
    counts = np.zeros(2 * N_FEATURES, np.int64)
    for chunk in chain.from_iterable(chunks(batch, _CHUNK_BYTES) for batch in batches):
        rows, features = extract_binary_features(chunk["text"])
        np.add.at(counts, chunk["label"].to_numpy()[rows] * N_FEATURES + features, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "seen": counts[cells]})


def _sample_training_set(
    labelled: DataFrame, size: int, seed: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return the features and +1/-1 labels of a seeded sample of up to ``size`` documents."""

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        def process_chunk(chunk: pa.Array) -> pa.Array:
            rows, features = extract_binary_features(chunk)
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), features.astype(np.int32)
            )

        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in chunks(texts, _CHUNK_BYTES)]
        )

    ids = labelled.select("doc_id").distinct()
    sampled_ids = ids.orderBy(xxhash64(lit(seed), "doc_id")).limit(size)
    sampled = lookup_join(labelled, sampled_ids, "doc_id", "left_semi")
    examples = sampled.groupBy("doc_id", "label").agg(
        F.min(extract_features("text")).alias("features")
    )
    table = examples.toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    rows = [features.values.to_numpy() for features in table["features"]]
    return [rows[i] for i in order], (2 * table["label"].to_numpy()[order] - 1).tolist()
