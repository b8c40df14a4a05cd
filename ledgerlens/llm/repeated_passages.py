"""Removal of passages that stand more than once in the corpus, by counting hashes of 200-byte strings.

A byte goes when some 200-byte string over it also starts at another place. A
full suffix array would answer that, but its suffixes are many times the size
of the corpus. Four steps keep memory and shuffles small and the answer exact:

1. Cover samples. Each 200-byte string names one place within it: the start of
   its 40-byte string with the smallest hash. The named places are the cover.
   Equal strings name the same place, so a string whose sample is unique in the
   corpus is left out.
2. Ranks. The strings that name one sample start side by side. They are ranked
   together by all the bytes they span; equal ranks settle a long tie at once.
3. Buckets. Only 200-byte strings that no rank has settled, near the ends of
   repeated passages, are hashed and their hashes counted, one range of hash
   values at a time. One member of each settled tie joins them, as they may
   equal it. No suffix is put in order: only equality matters here.
4. Bytes under repeated strings are removed.

Ranks only need to tell equal from different, so they are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.key_totals import MOST, SENT, DistinctKeys, in_blocks, in_order, note_in, sent_table, totals
from ledgerlens.llm.text_hashing import mixed, rolling_hashes, span_hashes, text_bytes
from ledgerlens.session import ship_package

LENGTH = 200
CHOICE = 40
BLOCK_BYTES = 1 << 19


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + width] for every i where that fits."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:len(out) - step], out[step:])
        have += step
    return out


def _ranges(marked: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of marked places, as one flat array."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges.astype(np.int64)


def _marks(ranges: np.ndarray, n: int) -> np.ndarray:
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, ranges[::2], 1)
    np.add.at(change, ranges[1::2], -1)
    return np.cumsum(change[:n]) > 0


class Block:
    """The texts of a block as one run of bytes, with the places where a string of LENGTH bytes can start."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = text_bytes(table["text"])
        self.n = len(self.data)
        sizes = np.diff(self.offsets)
        # Bytes from each place to the end of its text.
        self.left = np.repeat(self.offsets[1:], sizes) - np.arange(self.n)
        self.whole = self.left >= LENGTH

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        return span_hashes(self.data, at, at + length, seed=length)

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cover: each sample, with the first and the last place whose string names it."""
        if not self.whole.any():
            return (np.zeros(0, np.int64),) * 3
        short = rolling_hashes(self.data, CHOICE).astype(np.uint64)
        # The place in the lower half makes the leftmost of equal hashes the smallest.
        short = (short << np.uint64(32)) | np.arange(len(short), dtype=np.uint64)
        starts = np.flatnonzero(self.whole)
        named = (_sliding(short, LENGTH - CHOICE + 1, np.minimum)[starts] & np.uint64(2**32 - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(named)) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(named)]]) - 1
        return named[first], starts[first], starts[last]


def _within(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each first to its last."""
    sizes = last - first + 1
    skipped = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return np.arange(int(sizes.sum())) + skipped


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept, spans``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Texts count as
    UTF-8 bytes, a null as none. A byte is removed when a 200-byte string over
    it starts at another place too, in the same text or another one; overlaps
    count, and strings never cross texts. ``kept`` holds the other bytes,
    ``spans`` the start and end of each removed run. Rows that repeat repeat
    each other's strings. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    dealt, n_buckets = in_blocks(docs, block_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def note(key: tuple, *columns: np.ndarray) -> tuple:
        """Places that the block needs again in the next stage; they travel with its keys."""
        number = key[0].as_py()
        sizes = np.array([len(c) for c in columns])
        return number, number % n_buckets, None, None, np.concatenate([sizes, *columns]).astype(np.uint32).tobytes()

    def noted(answers: pa.Table, n: int) -> list[np.ndarray]:
        flat = np.frombuffer(note_in(answers), np.uint32).astype(np.int64)
        return np.split(flat[n:], np.cumsum(flat[:n])[:-1])

    def ranks(block: Block, sample: np.ndarray, first: np.ndarray, last: np.ndarray) -> DistinctKeys:
        spans = span_hashes(block.data, first, last + LENGTH, seed=1)
        return DistinctKeys.of(mixed(spans + (sample - first).astype(np.uint64)), n_buckets)

    def send_samples(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(in_order(table))
        keys = DistinctKeys.of(block.hashes(block.samples()[0], CHOICE), n_buckets)
        return sent_table(list(keys.rows(key[0].as_py(), MOST)))

    def send_ranks(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(in_order(table))
        found = block.samples()
        total = DistinctKeys.of(block.hashes(found[0], CHOICE), n_buckets).answers(answers, np.uint32)
        sample, first, last = (x[total > 1] for x in found)
        keys = ranks(block, sample, first, last)
        return sent_table([note(key, sample, first, last, total[total > 1]), *keys.rows(key[0].as_py(), MOST)])

    def send_unsettled(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(in_order(table))
        sample, first, last, total = noted(answers, 4)
        found = ranks(block, sample, first, last).answers(answers, np.uint32)
        equal, is_first = found & MOST, found > MOST
        settled = equal > 1
        # A tie that holds every place with its sample has no others to be compared with.
        sort = ~settled | is_first & (equal != total)
        strings = DistinctKeys.of(block.hashes(_within(first[sort], last[sort]), LENGTH), n_buckets)
        return sent_table([note(key, first[settled], last[settled], first[sort], last[sort]),
                           *strings.rows(key[0].as_py(), 2)])

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        block = Block(table)
        first, last, sorted_first, sorted_last = noted(answers, 4)
        repeated = np.zeros(block.n, bool)
        repeated[_within(first, last)] = True
        at = _within(sorted_first, sorted_last)
        strings = DistinctKeys.of(block.hashes(at, LENGTH), n_buckets)
        repeated[at[strings.answers(answers, np.uint8) > 1]] = True
        runs = _ranges(repeated)
        runs[1::2] += LENGTH - 1
        gone = _marks(runs, block.n)
        kept, spans = [], []
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            part = gone[a:b]
            kept.append(block.data[a:b][~part].tobytes())
            spans.append(_ranges(part).reshape(-1, 2).tolist())
        sizes = np.diff(block.offsets)
        removed = sizes - np.array([len(k) for k in kept], np.int64)
        return pa.table([table["doc_id"], pa.array(sizes), pa.array(removed), pa.array([len(s) for s in spans], pa.int64()),
                         pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])

    blocks = dealt.groupBy("block")
    answers = totals(blocks.applyInArrow(send_samples, SENT), MOST)
    answers = totals(blocks.cogroup(answers.groupBy("block")).applyInArrow(send_ranks, SENT), MOST, mark_first=True)
    answers = totals(blocks.cogroup(answers.groupBy("block")).applyInArrow(send_unsettled, SENT), 2)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, spans array<array<bigint>>")


def passage_digests(removed: DataFrame) -> DataFrame:
    """The counts of :func:`remove_repeats` with the SHA-256 of the bytes that stay."""
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
