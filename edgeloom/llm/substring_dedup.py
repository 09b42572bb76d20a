"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Texts are split into super-k-mers and shuffled once into buckets of bounded size. Each bucket sorts
its windows to find duplicates. Only the duplicates' positions are joined back to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    inline,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
)

from edgeloom.llm.batches import (
    CHUNK_BYTES,
    TextBuffer,
    binary_array,
    chunks,
    sizes_to_offsets,
    is_run_start,
    chunk_ranges,
)
from edgeloom.llm.columns import ROW_COLUMN, document_keys, pack, unpack
from edgeloom.llm.super_kmers import (
    BLOCK_SCHEMA,
    PLACE,
    RUN_SCHEMA,
    Partitioner,
    train_zstd_dictionary,
)

BUCKET_BYTES = 12 * 1024 * 1024
_BUCKETS_PER_TASK = 8
# A minimiser is a hot key if it alone would fill this fraction of a bucket.
_HOT_KEY_FRACTION = 0.25
_HOT_KEY_SAMPLE_BYTES = 64 * 1024
_EXAMPLES, _EXAMPLE_BYTES = 20_000, 512
_SEED = 7
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from each ``text`` the words of every window that also occurs earlier in the input.

    A window is ``width`` consecutive words; earlier means a smaller ``doc_id``, or an earlier start
    in the same document. Whitespace following a removed span is also removed; all other text is
    preserved. Adds ``n_words`` (before removal), ``n_removed`` and the ``removed`` word ranges.

    A null text stays null and has no words; a text shorter than a window is unchanged. Null ids
    sort last. Rows with the same id and text count as one document and get the same result. Rows
    that share only the id are ordered deterministically.
    """

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        ranges = chunk_ranges(TextBuffer.of(texts).sizes, CHUNK_BYTES)
        return pa.concat_arrays(
            [_remove_spans(texts[a:b], runs[a:b], width) for a, b in ranges]
        )

    by_document = find_repeated_windows(docs, width, bucket_bytes).groupBy(
        *document_keys()
    )
    runs = by_document.agg(collect_set(struct("start", "n_windows")).alias("runs"))
    result = inline(array(remove_spans(col(ROW_COLUMN)["text"], sort_array("runs"))))
    rows = (
        pack(docs, document_keys())
        .join(runs, list(document_keys()), "left")
        .select(ROW_COLUMN, result)
    )
    return unpack(rows, {name: col(name) for name in rows.columns[1:]})


def find_repeated_windows(
    docs: DataFrame, width: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find runs of consecutive windows that also occur earlier in the input.

    The result has the ``document_keys`` columns, ``start`` and ``n_windows``.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        "text", *(key.alias(name) for name, key in document_keys().items())
    )
    partitioner = plan_buckets(texts, width, bucket_bytes)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(partitioner.blocks, chain.from_iterable(map(chunks, batches)))

    def find_duplicates(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions in partitioner.repeated_runs(blocks, 2 * bucket_bytes):
            yield pa.record_batch(list(np.ascontiguousarray(positions.T)), list(PLACE))

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        partitioner.n_buckets // _BUCKETS_PER_TASK, min(partitioner.n_buckets, n_cores)
    )
    blocks = texts.mapInArrow(build_blocks, BLOCK_SCHEMA).repartitionById(
        n_tasks, "bucket"
    )
    return blocks.groupBy("bucket").applyInArrow(find_duplicates, RUN_SCHEMA)


def plan_buckets(texts: DataFrame, width: int, bucket_bytes: int) -> Partitioner:
    """Build a partitioner with enough buckets for all the text.

    The hot minimisers (at most four per bucket) and the compression dictionary come from a sample.
    Sampling affects only how windows are shuffled, never the result.
    """
    base = Partitioner(width)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes * base.expansion / bucket_bytes), 1)

    def to_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kmers, keys in map(base.cut, chain.from_iterable(map(chunks, batches))):
            strings = kmers.strings.cast(pa.binary())
            yield pa.record_batch({"minimiser": keys.view(np.int64), "string": strings})

    hot_key_bytes = _HOT_KEY_FRACTION * bucket_bytes
    fraction = min(_HOT_KEY_SAMPLE_BYTES / hot_key_bytes, 1.0)
    sampled = texts.sample(fraction, _SEED).mapInArrow(
        to_kmers, "minimiser bigint, string binary"
    )
    sizes = sampled.groupBy("minimiser").agg(F.sum(length("string")).alias("size"))
    hot_keys = sizes.filter(col("size") > fraction * hot_key_bytes).toArrow()[
        "minimiser"
    ]
    examples = sampled.select(substring("string", 1, _EXAMPLE_BYTES)).take(_EXAMPLES)
    dictionary = train_zstd_dictionary([bytes(example) for (example,) in examples])
    return Partitioner(
        width, n_buckets, hot_keys.to_numpy().view(np.uint64), dictionary
    )


def _remove_spans(texts: pa.Array, runs: pa.Array, width: int) -> pa.StructArray:
    """Remove the words covered by each text's window ``runs``, which must be sorted by start."""
    buf = TextBuffer.of(texts)
    words = buf.words()
    rows = runs.value_parent_indices().to_numpy()
    starts, n_windows = (column.to_numpy() for column in runs.flatten().flatten())
    ends = starts + n_windows + width - 1

    is_new_span = is_run_start(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    span_offsets = np.searchsorted(rows, np.arange(len(buf) + 1))

    word_starts = np.append(words.starts, len(buf.data))
    first_word = words.offsets[rows]
    byte_start = word_starts[first_word + starts]
    byte_end = np.minimum(word_starts[first_word + ends], buf.offsets[rows + 1])
    bounds = np.concatenate(
        [[0], np.column_stack([byte_start, byte_end]).ravel(), [len(buf.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    offsets = buf.offsets - sizes_to_offsets(byte_end - byte_start)[span_offsets]
    deduplicated = (
        binary_array(buf.data[keep_mask], offsets).cast(pa.binary()).view(pa.string())
    )

    fields = {
        "text": pc.if_else(texts.is_null(), None, deduplicated),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
