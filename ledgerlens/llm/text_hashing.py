"""Vectorised words and span hashes over Arrow text batches, for code that runs inside Spark tasks.

Texts stay as the UTF-8 bytes of the Arrow buffer. White space and the letters
A to Z are single bytes there, so words can be found and folded bytewise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; bounds the memory that a very long text needs.
STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets of each; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs_of_texts(offsets: np.ndarray, most: int = 4 * STEP) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs [i, j) of at most ``most`` bytes, or of one text where that is longer."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words: maximal runs without space or control white space."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = IS_WORD[data]
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    after = np.empty_like(word)
    after[-1], after[:-1] = False, word[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    k = 1
    while k < n:
        m = min(k, n - k)
        out[k:k + m] = out[:m] * np.uint64(pow(base, k, 2**64))
        k += m
    return out


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2^64; the usual length is kept for the next call."""
    if base not in _tables:
        _tables[base] = _powers(base, 2 * STEP), _powers(pow(base, -1, 2**64), 2 * STEP)
    if n <= 2 * STEP:
        return _tables[base]
    return _powers(base, n), _powers(pow(base, -1, 2**64), n)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of data[start:end] for spans in order of start. Equal bytes have equal hashes.

    Polynomial hashes come from differences of running sums, so overlapping
    spans cost no more than their ends.
    """
    base = (_BASE + 2 * seed * 0x632BE59BD9B4E019) % 2**64 | 1
    values = mixed(_VALUES + np.uint64(seed))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = int(np.searchsorted(starts, lo + STEP, "left"))
        hi = int(ends[i:j].max())
        powers, inverses = _power_tables(base, hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * powers[:hi - lo], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * inverses[a]
        i = j
    return mixed(out + np.uint64(seed) + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """32-bit hashes of data[i:i + length] for every i where that fits; quick, for choosing places."""
    powers, inverses = _power_tables(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(_VALUES.astype(np.uint32)[data] * powers[:len(data)].astype(np.uint32), dtype=np.uint32, out=sums[1:])
    h = (sums[length:] - sums[:-length]) * inverses[:len(data) + 1 - length].astype(np.uint32)
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    return h ^ (h >> np.uint32(13))


def shingle_hashes(words: np.ndarray, text_of: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their text numbers.

    A text with fewer words gives one hash of its whole word sequence; a text
    without words gives none.
    """
    counts = np.bincount(text_of, minlength=n_texts)
    long = counts[text_of] >= size
    at = np.flatnonzero(long)
    at = at[at + size <= len(words)]
    at = at[text_of[at] == text_of[at + size - 1]]
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = mixed(h * np.uint64(_BASE | 1) + words[at + k])
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        extra[has] = mixed(extra[has] * np.uint64(_BASE | 1) + words[firsts[short[has]] + k])
    extra = mixed(extra + counts[short].astype(np.uint64))
    h, owner = np.concatenate([h, extra]), np.concatenate([text_of[at], short])
    order = np.argsort(owner, kind="stable")
    return h[order], owner[order]
