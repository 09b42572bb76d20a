"""Read and write Arrow files of fixed-length token sequences that a trainer can memory-map.

A dataset is a directory with ``sequences/*.arrow`` and a Parquet ``manifest`` that lists the files
in order. Each file is an Arrow IPC stream of record batches followed by the IPC file footer, which
stores the offset of every batch. Each row is one sequence:

=================== ============================= ===========================================
``input_ids``       fixed-size list of unsigned   Packed documents, each followed by EOS
``attention_mask``  fixed-size list of boolean    False for padding at the end of a file
``doc_ids``         list of 64-bit integers       The documents that end in this sequence
``doc_ends``        list of 32-bit integers       Offset just past each document's EOS token
=================== ============================= ===========================================

All batches in a file except the last have the same row count, so a sequence is located by integer
division. Document boundaries are stored because the EOS token (``end_id``) may also occur inside
a text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.llm.batches import binary_array, chunks
from edgeloom.llm.tokenizer import Tokenizer
from edgeloom.operators.numbering import add_running_totals
from edgeloom.runtime.files import Location, PathLike
from edgeloom.runtime.scratch import checkpoint_with_count
from edgeloom.runtime.session import broadcast
from edgeloom.sinks.tables import write_table

_SEQUENCES, _MANIFEST = "sequences", "manifest"
_FILE_SCHEMA = "file_name string, n_docs bigint, n_tokens bigint, n_sequences bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class SequenceFormat:
    """Packing settings. ``end_id`` terminates every document and pads a file's last sequence."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 512

    def __post_init__(self) -> None:
        if self.end_id < 0 or min(self.sequence_length, self.sequences_per_batch) < 1:
            raise ValueError(
                "the end id must not be negative, and lengths must be positive"
            )

    def schema(self, tokenizer: Tokenizer) -> pa.Schema:
        fields = {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(tokenizer.id_type), self.sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        return pa.schema(
            fields, {"tokenizer": tokenizer.version, "end_id": str(self.end_id)}
        )


def write_token_files(
    docs: DataFrame, output_dir: PathLike, tokenizer: Tokenizer, layout: SequenceFormat
) -> DataFrame:
    """Tokenize full texts into a new dataset in ``doc_id`` order and return its manifest.

    Each task writes one ``doc_id`` range to a file name unique to its attempt. The manifest is
    committed last and lists only complete files, so readers never see a failed task's output.
    ``output_dir`` must be accessible to both Spark and PyArrow from every executor.

    A null text is treated as empty and yields only the EOS token. Null ids sort first, and rows
    that share an id are all written, ordered by text. Empty input produces an empty manifest.
    """
    if layout.end_id > np.iinfo(tokenizer.id_type).max:
        raise ValueError(f"the end id {layout.end_id} does not fit the tokenizer's ids")
    output_dir = Location(docs.sparkSession, output_dir).require_empty()
    sequences_dir = str((output_dir / _SEQUENCES).make_folder())
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _write_file(
                chain([first], batches), sequences_dir, tokenizer_bc.value, layout
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files, n_files = checkpoint_with_count(
        ordered.mapInArrow(write_partition, _FILE_SCHEMA)
    )
    sizes = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
    totals = add_running_totals(files, [], ["file_name"], sizes, n_files)
    start_offsets = {name: col(name) - size for name, size in sizes.items()}
    return write_table(totals.withColumns(start_offsets), output_dir / _MANIFEST)


def read_token_files(spark: SparkSession, dataset_dir: PathLike) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the dataset, excluding padding. ``ids`` holds its
    token ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    dataset_dir = Location(spark, dataset_dir)
    manifest = spark.read.parquet((dataset_dir / _MANIFEST).for_reading)
    sequences_dir = str(dataset_dir / _SEQUENCES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with SequenceFile(f"{sequences_dir}/{entry['file_name']}") as file:
                yield from file.documents(entry["first_token"])

    files = manifest.select("file_name", "first_token").repartition(
        max(manifest.count(), 1)
    )
    return files.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


class SequenceFile:
    """Random-access reader for a sequence file. Mounted files are memory-mapped, not copied."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._source = filesystem.open_input_file(path)
        self._reader = ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last = self._reader.num_record_batches - 1
        return last * self._batch_rows + len(self._reader.get_batch(last))

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as views of the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch = self._reader.get_batch(index // self._batch_rows)
        row = index % self._batch_rows
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this file's ``read_token_files`` rows, with offsets starting at ``first_token``."""
        remainder = np.empty(0, "<u4")
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            unpadded = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([remainder, unpadded.to_numpy()], dtype="<u4")
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                rows * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.concatenate([[0], len(remainder) + ends])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids.view(np.uint8), 4 * offsets).cast(
                        pa.binary()
                    ),
                }
            )
            remainder = ids[offsets[-1] :]
            first_token = first_token + offsets[-1]


class _SequencePacker:
    """Buffers tokenized documents and packs them into batches of fixed-length sequences."""

    def __init__(self, tokenizer: Tokenizer, layout: SequenceFormat) -> None:
        self.schema = layout.schema(tokenizer)
        self.totals = {"n_docs": 0, "n_tokens": 0, "n_sequences": 0}
        self._tokenizer, self._layout = tokenizer, layout
        self._ids = np.empty(0, tokenizer.id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        for docs in chain.from_iterable(map(chunks, batches)):
            ids, offsets = self._tokenizer.encode(docs["text"])
            ends = len(self._ids) + offsets[1:] + np.arange(1, len(offsets))
            ids_with_eos = np.insert(ids, offsets[1:], self._layout.end_id)
            self._ids, self._ends = np.append(self._ids, ids_with_eos), np.append(
                self._ends, ends
            )
            self._doc_ids = pa.concat_arrays([self._doc_ids, docs["doc_id"]])
            while len(self._ids) >= tokens_per_batch:
                yield self._take(tokens_per_batch)
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, count: int) -> pa.RecordBatch:
        length = self._layout.sequence_length
        ids = np.pad(
            self._ids[:count], (0, -count % length), constant_values=self._layout.end_id
        )
        mask = np.pad(np.ones(count, bool), (0, -count % length))
        bounds = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, length), side="right"
        )
        n_docs = int(bounds[-1])
        offsets = bounds.astype(np.int32)
        doc_ends = ((self._ends[:n_docs] - 1) % length + 1).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, length),
            pa.FixedSizeListArray.from_arrays(mask, length),
            pa.ListArray.from_arrays(offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(offsets, doc_ends),
        ]
        self._ids, self._doc_ids = self._ids[count:], self._doc_ids[n_docs:]
        self._ends = self._ends[n_docs:] - count
        for name, amount in zip(
            self.totals, (n_docs, count, len(ids) // length), strict=True
        ):
            self.totals[name] += amount
        return pa.record_batch(columns, self.schema)


def _write_file(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    tokenizer: Tokenizer,
    layout: SequenceFormat,
) -> pa.RecordBatch:
    file_name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(f"{output_dir}/{file_name}")
    packer = _SequencePacker(tokenizer, layout)
    with filesystem.open_output_stream(path) as sink, ipc.new_file(
        sink, packer.schema
    ) as writer:
        for batch in packer.pack(batches):
            writer.write_batch(batch)
    return pa.RecordBatch.from_pylist([{"file_name": file_name, **packer.totals}])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
