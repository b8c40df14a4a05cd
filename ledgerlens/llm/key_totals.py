"""Counting 64-bit keys over a whole corpus and returning the totals to where the keys came from.

Documents are dealt into blocks by a hash of their id. A block counts its own
keys first and sends each distinct one once, packed into one row per bucket.
So a key that stands in every document costs one entry per block, and no
bucket grows large because of it. The task of a bucket sorts the keys of that
bucket, sums the counts, and answers each row in the order of its keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "block int, bucket int, keys binary, counts binary, note binary"
ANSWERED = "block int, bucket int, totals binary, note binary"
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS = 64
# The largest total in 32 bits; the bit above it marks the first of equal keys.
MOST = 2**31 - 1
# For totals that must be whole, however large the corpus.
WHOLE = 2**63 - 1


def kind_of(most: int) -> type:
    """The smallest kind of number that holds totals up to ``most``."""
    return np.uint8 if most < 2**8 else np.uint32 if most < 2**32 else np.uint64


def to_planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: compression then shrinks the empty high bytes."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` with blocks of about ``block_bytes`` of text, and the number of buckets to use."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(max(1, size // block_bytes))).cast("int")
    return docs.select("doc_id", "text", block.alias("block")), max(LEAST_BUCKETS, size // BUCKET_BYTES)


def in_order(table: pa.Table) -> pa.Table:
    """The rows of a block in an order that every stage repeats."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass
class DistinctKeys:
    """The distinct keys of a block in order of bucket and key."""

    keys: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    place: np.ndarray  # for each key as given, its number among the distinct ones

    @classmethod
    def of(cls, keys: np.ndarray, n_buckets: int) -> DistinctKeys:
        distinct, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        # Buckets are ranges of keys, so the order of keys is that of buckets too.
        buckets = ((distinct >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
        return cls(distinct, buckets, counts, place)

    def rows(self, block: int, most: int) -> Iterator[tuple]:
        """One row per bucket; counts above ``most`` are sent as ``most``."""
        counts = np.minimum(self.counts, most).astype(kind_of(most))
        cuts = np.flatnonzero(np.diff(self.buckets)) + 1
        if len(self.keys):
            for a, b in zip([0, *cuts], [*cuts, len(self.keys)], strict=True):
                steps = np.diff(self.keys[a:b], prepend=np.uint64(0))
                yield block, int(self.buckets[a]), to_planes(steps), to_planes(counts[a:b]), None

    def answers(self, table: pa.Table, kind: type) -> np.ndarray:
        """The totals that came back, one for each key as given."""
        rows = [x for x in table.select(["bucket", "totals"]).to_pylist() if x["totals"] is not None]
        parts = [from_planes(x["totals"], kind) for x in sorted(rows, key=lambda x: x["bucket"])]
        return np.concatenate([np.zeros(0, kind), *parts])[self.place]


def sent_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [()] * 5
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["block", "bucket", "keys", "counts", "note"])


def note_in(table: pa.Table) -> bytes:
    """The note that the block sent to itself in the stage before."""
    return next((x for x in table["note"].to_pylist() if x is not None), b"")


def totals(sent: DataFrame, most: int, mark_first: bool = False) -> DataFrame:
    """Answer every row with the corpus totals of its keys, none above ``most``. Notes pass unchanged.

    With ``mark_first``, one of the rows that sent a key gets the total plus MOST + 1.
    """
    kind = kind_of(most)

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(from_planes(x or b"", np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        counts = [from_planes(x or b"", kind) for x in table["counts"].to_pylist()]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        group = np.cumsum(new) - 1
        sums = np.bincount(group, np.concatenate(counts)[order]) if len(keys) else np.zeros(0)
        answer = np.empty(len(keys), kind)
        answer[order] = np.minimum(sums, most).astype(kind)[group]
        if mark_first:
            answer[order[new]] += kind(MOST + 1)
        ends = np.cumsum([len(p) for p in parts])
        out = [to_planes(answer[e - len(p):e]) if len(p) else None for e, p in zip(ends, parts, strict=True)]
        return pa.table([table["block"], table["bucket"], pa.array(out, pa.binary()), table["note"]],
                        ["block", "bucket", "totals", "note"])

    return sent.groupBy("bucket").applyInArrow(add_up, ANSWERED)
