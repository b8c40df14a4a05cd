"""Packing documents into training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one piece per binary digit of the
rest. Every piece is a sequence of its own, so no sequence holds two documents
and none needs padding. Sequences of equal length form a bucket, from which a
training batch can be filled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

LONGEST = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# Words kept with their ids; more are dropped and looked up again.
KEPT_WORDS = 300_000


# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its tokens as bytes. Its file writes bytes without a visible character as later ones."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    return {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    Byte-level BPE never joins text across a single space between two words,
    so a text's ids are those of its words, each with the space before it.
    New words go through tiktoken with the same vocabulary, which is several
    times as fast on them. Texts where white space follows a space, or that
    hold a special token, are encoded whole by tokenizers.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        special = [t.content for t in whole.get_added_tokens_decoder().values()]
        ranks = vocabulary_bytes({t: i for t, i in whole.get_vocab(with_added_tokens=False).items() if t not in special})
        self._whole = whole.encode
        self._word = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._odd = re.compile("|".join([r" \s", *map(re.escape, special)]))

    def _look_up(self, word: str) -> bytes:
        ids = array("I", self._word(" " + word)).tobytes()
        if len(word) < 64:
            if len(self._known) >= KEPT_WORDS:
                self._known.clear()
            self._known[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self._odd.search(text):
            return array("I", self._whole(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        known = self._known.get
        return array("I", self._word(first)).tobytes() + b"".join([known(w) or self._look_up(w) for w in words])


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python process, so that later tasks find its words known."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str | None = None, longest: int = LONGEST) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. A null text is
    empty; an empty text is the end-of-document id alone. ``ids`` is binary
    (little-endian unsigned 32-bit). ``start`` counts the document's ids
    before the piece. Pieces fill their sequence, so ``offset`` is 0 and
    ``length`` names the bucket. Rows that repeat are packed again. An empty
    table gives no rows. Tasks only read and write rows: nothing is shuffled.

    ``tokenizer_path`` must be readable on every executor; it defaults to the
    byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = array("I", [END_OF_DOCUMENT]).tobytes()
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path).ids
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                rows: tuple[list, ...] = ([], [], [], [], [])
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encode(text or "") + end
                    n, at = len(ids) // 4, 0
                    for size in piece_lengths(n, longest):
                        for column, value in zip(rows, (doc, at, size, ids[4 * at:4 * (at + size)], n), strict=True):
                            column.append(value)
                        at += size
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (
                    batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store sequences by length, one folder per bucket, for readers that batch equal lengths."""
    packed.hint("rebalance", "length").write.partitionBy("length").parquet(path)


def piece_digests(packed: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids instead of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
