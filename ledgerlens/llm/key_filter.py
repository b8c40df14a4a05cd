"""A Bloom filter of 64-bit keys, built by Spark tasks and small enough to send to all of them.

A filter never misses a key that it holds. Keys that it lets through by
mistake cost work, never a result, as long as what passes is counted exactly
afterwards. Its size is bounded whatever the number of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^28 bits are 32 MB. With more than some 30 million keys the filter lets more and more through.
MOST_BITS = 28
LEAST_BITS = 16
_CHUNK_BITS = 16
# Keys that a task gathers before it sends their places, packed by chunk.
KEYS_AT_ONCE = 1 << 18
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - bits)
    return (keys >> shift).astype(np.int64), (keys * _ODD >> shift).astype(np.int64)


def build(keys: DataFrame) -> Broadcast:
    """The filter over the only column of ``keys``, a bigint; null keys are not allowed, repeated ones harmless."""
    keys = keys.toDF("key")
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * keys.count()).bit_length()))

    def packed(keys: np.ndarray) -> pa.RecordBatch:
        """The places of these keys, one row per chunk."""
        places = np.unique(np.concatenate(_places(keys, bits)))
        chunk, first = np.unique(places >> _CHUNK_BITS, return_index=True)
        within = np.split((places & (1 << _CHUNK_BITS) - 1).astype(np.uint16), first[1:])
        return pa.record_batch([pa.array(chunk.astype(np.int32)), pa.array([x.tobytes() for x in within[:len(chunk)]], pa.binary())],
                               ["chunk", "places"])

    def mark(batches):
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch["key"].to_numpy(zero_copy_only=False).view(np.uint64))
            n += len(batch)
            if n >= KEYS_AT_ONCE:
                yield packed(np.concatenate(waiting))
                waiting, n = [], 0
        if n:
            yield packed(np.concatenate(waiting))

    def pack(table: pa.Table) -> pa.Table:
        marks = np.zeros(1 << _CHUNK_BITS, np.uint8)
        for places in table["places"].to_pylist():
            marks[np.frombuffer(places, np.uint16)] = 1
        return pa.table([table["chunk"][:1], pa.array([np.packbits(marks, bitorder="little").tobytes()])], ["chunk", "marks"])

    chunks = keys.mapInArrow(mark, "chunk int, places binary").groupBy("chunk").applyInArrow(pack, "chunk int, marks binary")
    held = np.zeros((1 << bits - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in chunks.toLocalIterator():
        held[row.chunk] = np.frombuffer(row.marks, np.uint8)
    return keys.sparkSession.sparkContext.broadcast((bits, held.ravel()))


def holds(sent: Broadcast, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter lets it through."""
    bits, held = sent.value
    out = np.ones(len(keys), bool)
    for places in _places(keys, bits):
        out &= (held[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
    return out
