"""Compress sketches to near their entropy to reduce shuffle size.

A sketch is mostly small random numbers, one per byte, which Spark's shuffle codec barely shrinks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_PACKED_SCHEMA = "task int, ids array<bigint>, lengths array<int>, packed binary"


def shuffle_sketches(
    df: DataFrame, column: str, partition_id: Column, num_partitions: int
) -> DataFrame:
    """Shuffle each ``id`` and its binary ``column``, unchanged, to partition ``partition_id``."""
    routed = df.select(partition_id.cast("int"), col("id").cast("bigint"), column)
    packed = routed.toDF("task", "id", "sketch").mapInArrow(
        _pack_sketches, _PACKED_SCHEMA
    )
    partitioned = packed.repartitionById(num_partitions, "task")
    return partitioned.mapInArrow(_unpack_sketches, "id bigint, sketch binary").toDF(
        "id", column
    )


def _pack_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("task")
        partition_ids, start_idx = np.unique(
            np.asarray(batch["task"]), return_index=True
        )
        offsets = np.append(start_idx, len(batch)).astype(np.int32)
        lengths = pc.binary_length(batch["sketch"]).cast(pa.int32())
        byte_ends = np.cumsum(np.asarray(lengths))[offsets[1:] - 1]
        payloads = np.split(
            np.frombuffer(batch["sketch"].buffers()[2], np.uint8), byte_ends
        )[:-1]
        yield pa.record_batch(
            {
                "task": partition_ids,
                "ids": pa.ListArray.from_arrays(offsets, batch["id"]),
                "lengths": pa.ListArray.from_arrays(offsets, lengths),
                "packed": [_compress(payload) for payload in payloads],
            }
        )


def _unpack_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, lengths, packed in zip(*batch.columns[1:], strict=True):
            offsets = np.append(0, np.cumsum(np.asarray(lengths.values))).astype(
                np.int32
            )
            payload = _decompress(packed.as_buffer(), int(offsets[-1]))
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(payload)]
            sketches = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
            yield pa.record_batch([ids.values, sketches], names=["id", "sketch"])


def _compress(payload: np.ndarray) -> bytes:
    """Compress with zstd, placing all low nibbles before the mostly zero high nibbles."""
    first, second = np.append(payload, np.zeros(len(payload) % 2, np.uint8)).reshape(
        2, -1
    )
    return pa.compress(_swap_nibbles(first, second), "zstd", asbytes=True)


def _decompress(packed: pa.Buffer, length: int) -> np.ndarray:
    nibbles = np.frombuffer(
        pa.decompress(packed, length + length % 2, "zstd"), np.uint8
    )
    return _swap_nibbles(*nibbles.reshape(2, -1))


def _swap_nibbles(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Swap the high nibbles of ``first`` with the low nibbles of ``second``. Self-inverse."""
    return np.concatenate([first & 0x0F | second * 16, first // 16 | second & 0xF0])
