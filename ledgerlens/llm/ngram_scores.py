"""Language-model scores by stupid backoff over the corpus's own n-gram counts.

N-grams are counted in tables partitioned by hash. Every document's n-grams
meet their corpus counts there, and the scores are summed per document. A
document's own n-grams are subtracted first: otherwise each of them would be
known, and nothing would ever back off.

An n-gram can stand in another document only if its shorter parts do. So the
pairs that several documents share are found first, and longer n-grams are
counted only where they are made of such pairs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import key_filter
from ledgerlens.llm.key_totals import (
    BUCKET_BYTES,
    SENT,
    WHOLE,
    DistinctKeys,
    from_planes,
    in_blocks,
    in_order,
    sent_table,
    totals,
)
from ledgerlens.llm.text_hashing import FOLDED, mixed, runs_of_texts, span_hashes, text_bytes, word_spans
from ledgerlens.plans.storage import shared_dir, write_stage
from ledgerlens.session import ship_package

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
# The part of a key that is looked up, as a mask, and the filter of such parts.
Filter = tuple[np.uint64, Broadcast]


def _ngrams(table: pa.Table, order: int, shared: dict[int, Filter]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Keys of the 1-grams to ``order``-grams, the words they end at, and the text of each word.

    Left out are n-grams that no other document can hold: those that the filter of shared ones for their length
    does not pass, or of which a shorter part was left out.
    """
    data, offsets = text_bytes(table["text"])
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(FOLDED[data], starts, ends)
    keys, at, run, open_to = [words], [np.arange(len(words))], words, np.ones(len(words), bool)
    for n in range(2, order + 1):
        # run: hashes of the (n-1)-grams that begin at each word; extend each by the word after it.
        run = mixed(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:] + np.uint64(n))
        open_to = open_to[:-1] & open_to[1:] & (owner[:len(run)] == owner[n - 1:])
        if n in shared:
            first, held = shared[n]
            begins = np.flatnonzero(open_to)
            open_to[begins[~key_filter.holds(held, run[begins] & first)]] = False
        whole = np.flatnonzero(open_to)
        keys.append(run[whole])
        at.append(whole + n - 1)
    return keys, at, owner


def _shared(docs: DataFrame, size: int, shorter: dict[int, Filter], n_buckets: int) -> Filter:
    """A filter of the n-grams of one length that stand in two documents or more.

    Only the first bytes of a key are sent, two bits more than the corpus has bytes. So few n-grams of one document
    share them with another n-gram, and those that do are only counted without need.
    """
    n_bytes = min(8, -(-(4 * n_buckets * BUCKET_BYTES - 1).bit_length() // 8))
    first = np.uint64(2**64 - 2 ** (64 - 8 * n_bytes))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for i, j in runs_of_texts(offsets):
                keys, at, owner = _ngrams(pa.table([batch["text"][i:j]], ["text"]), size, shorter)
                key, text = keys[-1] & first, owner[at[-1]]
                order = np.lexsort((text, key))
                key, text = key[order], text[order]
                again = (key[1:] == key[:-1]) & (text[1:] == text[:-1])
                once_a_text = DistinctKeys.of(np.concatenate([key[:1], key[1:][~again]]), n_buckets)
                yield from sent_table(list(once_a_text.rows(0, 2))).to_batches()

    def in_several(table: pa.Table) -> pa.Table:
        key = np.concatenate([np.cumsum(from_planes(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()])
        texts = np.concatenate([from_planes(x, np.uint8) for x in table["counts"].to_pylist()])
        ranked = np.sort(key)
        found = np.unique(np.concatenate([key[texts > 1], ranked[1:][ranked[1:] == ranked[:-1]]]))
        return pa.table([pa.array(found.view(np.int64))], ["key"])

    found = docs.mapInArrow(seen, SENT).groupBy("bucket").applyInArrow(in_several, "key bigint")
    path = os.path.join(shared_dir(docs.sparkSession), "shared-ngrams", uuid.uuid4().hex)
    return first, key_filter.build(write_stage(found, path))


def _elsewhere(keys: np.ndarray, owner: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Corpus counts without the document's own occurrences."""
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
    group = np.cumsum(new) - 1
    own = np.empty(len(k), np.int64)
    own[order] = np.bincount(group)[group] if len(k) else 0
    return total.astype(np.int64) - own


def score(docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id, n_words, log_score, mean_log_score, n_backed_off``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Words are runs
    without white space, A to Z in lower case. A word scores count(n-gram) /
    count(its first n-1 words) for the longest n-gram, up to ``order`` words,
    that other documents hold, times 0.4 for every step down; a word that no
    other document holds counts as seen once. ``log_score`` sums the natural
    logarithms over the whole text. Null texts and texts without words score 0
    over 0 words, with a null mean. Rows that repeat count as other documents.
    An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    dealt, n_buckets = in_blocks(docs, block_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Its total is the number of words in the corpus.
    every_word = np.array([1], np.uint64)
    shared: dict[int, Filter] = {}
    for size in range(2, order):
        shared[size] = _shared(docs.select("text"), size, shared.copy(), n_buckets)

    def all_keys(keys: list[np.ndarray]) -> DistinctKeys:
        return DistinctKeys.of(np.concatenate([*keys, np.repeat(every_word, len(keys[0]))]), n_buckets)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        keys, _, _ = _ngrams(in_order(table), order, shared)
        return sent_table(list(all_keys(keys).rows(key[0].as_py(), WHOLE)))

    def add_scores(key: tuple, table: pa.Table, counts: pa.Table) -> pa.Table:
        table = in_order(table)
        keys, at, owner = _ngrams(table, order, shared)
        n_texts, n = len(table), len(keys[0])
        words = np.bincount(owner, minlength=n_texts)
        sums, backed_off = np.zeros(n_texts), np.zeros(n_texts, np.int64)
        if n:
            found = all_keys(keys).answers(counts, np.uint64)
            cuts = np.cumsum([len(k) for k in keys])
            seen = [_elsewhere(k, owner[a], found[c - len(k):c]) for k, a, c in zip(keys, at, cuts, strict=True)]
            others = np.maximum(int(found[-1]) - words[owner], 1)
            value = np.maximum(seen[0], 1) / others
            longest = np.ones(n, np.int64)
            before, place = seen[0], np.arange(n) - np.searchsorted(owner, owner)
            for size in range(2, order + 1):
                here, has = at[size - 1], np.zeros(n, np.int64)
                has[here] = seen[size - 1]
                # The history of the n-gram that ends at a word is the (n-1)-gram that ends at the word before.
                history = np.concatenate([[1], before[:-1]])
                known = np.zeros(n, bool)
                known[here] = has[here] > 0
                lower = np.where(place >= size - 1, BACKOFF * value, value)
                value = np.where(known, has / np.maximum(history, 1), lower)
                longest[known] = size
                before = has
            sums = np.bincount(owner, np.log(value), n_texts)
            possible = np.minimum(place + 1, order)
            backed_off = np.bincount(owner, longest < possible, n_texts).astype(np.int64)
        mean = pa.array(sums / np.maximum(words, 1), mask=words == 0)
        return pa.table([table["doc_id"], pa.array(words.astype(np.int64)), pa.array(sums), mean, pa.array(backed_off)],
                        ["doc_id", "n_words", "log_score", "mean_log_score", "n_backed_off"])

    counted = totals(dealt.groupBy("block").applyInArrow(
        count, SENT), WHOLE)
    return dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        add_scores, f"doc_id {kind}, n_words bigint, log_score double, mean_log_score double, n_backed_off bigint")
