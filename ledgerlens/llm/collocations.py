"""Phrases whose words stand together more often than their parts suggest, mined by partitioning the corpus.

A phrase that occurs ``support`` times in the corpus occurs at least
``support / SHARDS`` times in one of its shards. So each shard is mined
completely at that lower support, first for word pairs, then for longer phrases
made of such pairs. The phrases that are frequent in any shard are then
counted in the whole corpus, by their text, and scored from these exact counts.

Mining works on hashes and sends each run's distinct keys once, so a phrase
that stands in every document costs one row per run. A collision of hashes can
only add a phrase to the last count, never change a count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import key_filter
from ledgerlens.llm.text_hashing import FOLDED, mixed, runs_of_texts, span_hashes, text_bytes
from ledgerlens.plans.storage import shared_dir, write_stage
from ledgerlens.session import ship_package

LONGEST = 4
# Documents are dealt to shards by hash, so shards are about equal in size. A power of two up to 8: it fits in a key.
SHARDS = 4
RUN_BYTES = 2 << 20
_SHARD_MASK = np.uint64(7)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False


class Run:
    """The words of a few texts: which they are, in which language, and which of them follow each other in a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang_of_text: np.ndarray, shard_of_text: np.ndarray):
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # A text's end cuts a word that would run on into the next text.
        cuts = offsets[1:-1][inside[np.minimum(offsets[1:-1], len(data) - 1)]] if len(data) else offsets[:0]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts - 1]]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts] + text
        self.follows = piece[1:] == piece[:-1]
        spelled = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(ends - starts, out=spelled[1:])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(spelled), pa.py_buffer(FOLDED[data[inside]])]).dictionary_encode()
        self.words = words.dictionary
        self.word = words.indices.to_numpy().astype(np.int64)
        self.lang, self.shard = lang_of_text[text], shard_of_text[text]

    def keys(self, lang_keys: np.ndarray) -> np.ndarray:
        """A hash for each word and its language."""
        data, offsets = _binary(self.words)
        return mixed(span_hashes(data, offsets[:-1], offsets[1:])[self.word] + lang_keys[self.lang])


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))


def _lang_keys(langs: pa.Array) -> np.ndarray:
    data, offsets = _binary(langs)
    return span_hashes(data, offsets[:-1], offsets[1:]) * _ODD


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Run, pa.Array]]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
        for i, j in runs_of_texts(np.concatenate([[0], np.cumsum(sizes)]), RUN_BYTES):
            data, offsets = text_bytes(batch["text"][i:j])  # the rest of the batch is not copied
            yield Run(data, offsets, langs.indices.to_numpy()[i:j], batch["shard"].to_numpy()[i:j]), langs.dictionary
        pa.default_memory_pool().release_unused()


def _phrase_keys(run: Run, words: np.ndarray, filters: dict[int, Broadcast], longest: int = LONGEST) -> Iterator[tuple]:
    """For 2 to ``longest`` words: the size, the places where a phrase begins, and its keys, with the shard's bits free.

    A longer phrase is looked at only where both of its shorter parts pass the filter for their size, if there is one.
    """
    key, whole = words, key_filter.holds(filters[1], words)
    for size in range(2, longest + 1):
        key = mixed(key[:-1] * _ODD + words[size - 1:] + np.uint64(size))
        # The part that ends at the phrase's last word begins one word later.
        whole = whole[:-1] & whole[1:] & run.follows[size - 2:][:len(key)]
        at = np.flatnonzero(whole)
        keys = key[at] & ~_SHARD_MASK
        yield size, at, keys
        if size in filters:
            whole[at[~key_filter.holds(filters[size], keys)]] = False


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run, langs in _runs(batches):
        n = len(run.words)
        both, counts = np.unique(run.lang.astype(np.int64) * n + run.word, return_counts=True)
        yield pa.record_batch([langs.take(pa.array(both // max(n, 1))), run.words.take(pa.array(both % max(n, 1))).cast(
            pa.binary()), pa.array(counts)], ["lang", "phrase", "n"])


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        data, offsets = _binary(batch["phrase"])
        key = mixed(span_hashes(data, offsets[:-1], offsets[1:]) + _lang_keys(langs.dictionary)[langs.indices.to_numpy()])
        yield pa.record_batch([pa.array(key.view(np.int64))], ["key"])


def _mine(docs: DataFrame, sizes: range, filters: dict[int, Broadcast], support: int) -> DataFrame:
    """Keys of the phrases of these sizes that are frequent within at least one shard."""
    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, langs in _runs(batches):
            found = [keys | run.shard[at].astype(np.uint64) for size, at, keys in _phrase_keys(
                run, run.keys(_lang_keys(langs)), filters, sizes[-1]) if size in sizes]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = docs.mapInArrow(shard_keys, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") * SHARDS >= support).select(F.col("key").bitwiseAND(F.lit(~int(_SHARD_MASK))))


def _count_phrases(docs: DataFrame, filters: dict[int, Broadcast]) -> DataFrame:
    """Exact counts of all phrases that pass the filters, by language and text."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, langs in _runs(batches):
            n = max(len(run.words), 1)
            # Numbers that stand for a language and its first words, without collisions.
            rank = run.lang.astype(np.int64) * n + run.word
            for size, at, keys in _phrase_keys(run, run.keys(_lang_keys(langs)), filters):
                at = at[key_filter.holds(filters[size], keys)]
                both, first, place, counts = np.unique(
                    rank[at] * n + run.word[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
                rank = np.zeros(len(rank), np.int64)
                rank[at] = place
                begins = at[first]
                text = pc.binary_join_element_wise(*[run.words.take(pa.array(run.word[begins + k])) for k in range(size)],
                                                   pa.scalar(b" ", pa.large_binary()))
                yield pa.record_batch([langs.take(pa.array(run.lang[begins])), text.cast(pa.binary()), pa.array(
                    np.full(len(begins), size, np.int32)), pa.array(counts)], ["lang", "phrase", "words", "n"])

    return docs.mapInArrow(phrases, "lang string, phrase binary, words int, n bigint").groupBy(
        "lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int = 30) -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and the phrases of 2 to 4 words that occur ``support`` times or more in a language.

    ``docs`` needs ``text, lang``; see :func:`collocations`. Both tables have ``lang, phrase, words, n``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = os.path.join(shared_dir(spark), "collocations", uuid.uuid4().hex)
    lang = F.coalesce("lang", F.lit("und"))
    dealt = docs.select("text", lang.alias("lang"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int").alias("shard"))

    def kept(name: str, table: DataFrame) -> DataFrame:
        return write_stage(table, os.path.join(folder, name))

    words = kept("words", dealt.mapInArrow(_count_words, "lang string, phrase binary, n bigint").groupBy(
        "lang", "phrase").agg(F.sum("n").alias("n")))
    # Written first: two Python steps in one stage would leave twice as many Python workers in memory for later stages.
    filters = {1: key_filter.build(kept("frequent-words", words.where(F.col("n") >= support).select(
        "lang", "phrase").mapInArrow(_word_keys, "key bigint")))}
    for name, sizes in (("pairs", range(2, 3)), ("longer", range(3, LONGEST + 1))):
        found = key_filter.build(kept(name, _mine(dealt, sizes, filters, support)))
        filters |= dict.fromkeys(sizes, found)
    phrases = kept("phrases", _count_phrases(dealt, filters).where(F.col("n") >= support))
    as_text = lambda t: t.withColumn("phrase", F.col("phrase").cast("string"))
    return as_text(words.withColumn("words", F.lit(1))), as_text(phrases)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("w", first, length), " ")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """Per language its ``most`` strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` needs ``text, lang``; other columns are ignored. Texts are taken with A to Z in lower case and cut
    into pieces at line breaks and the marks ``.,;:!?``; words end at spaces and tabs, and phrases of 2 to 4
    words lie within a piece. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language. The score is 2,000,000 * a / (l + r), rounded down. A phrase that mostly (80%) occurs
    within one longer frequent phrase is left out.

    A null text is empty; a null language counts as ``und``. Rows that repeat are counted again. Equal scores rank by
    count, then by the phrase's bytes. An empty table gives no rows.
    """
    words, phrases = frequent_phrases(docs, support)
    big = lambda c: F.col(c).cast("decimal(20,0)")
    split = phrases.withColumn("w", F.split("phrase", " "))
    counts = words.where(F.col("n") >= support).unionByName(phrases).select("lang", "phrase", "n")
    count_of = lambda name: counts.select(F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(f"{name}_part"),
                                          F.col("n").alias(name))
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _part(F.lit(1), F.col("k")).alias("head"),
        _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(count_of(name), (F.col("lang") == F.col(f"{name}_lang")) & (F.col(side) == F.col(f"{name}_part")))
    score = F.expr("(cast(a AS decimal(20,0)) * 2000000BD) div (cast(l AS decimal(20,0)) + cast(r AS decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    # Every shorter phrase within a longer one, with the largest count of such a longer phrase.
    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda i: F.array_join(F.slice("w", i, size), " "))))
    within = split.where("words > 2").select("lang", F.explode(places).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").select("lang", "phrase", "cut.*", "longer").where(
        F.col("longer").isNull() | (100 * big("longer") < 80 * big("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks all of its phrases.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = free.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = words.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n"))
    return ranked.join(totals, F.col("lang") == F.col("of_lang")).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
