"""A quality classifier learned from preference pairs (Bradley-Terry).

Every pair of a good and a poor labelled document says that the first is
preferred. Logistic loss on the difference of their features gives a weight
per feature, and so a score per document. The cut between good and poor is a
quantile of the scores of labelled documents: as many lie below it as are
labelled poor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_hashing import FOLDED, runs_of_texts, span_hashes, text_bytes, word_spans
from ledgerlens.operators.ordering import global_ordinal, running_total
from ledgerlens.session import ship_package

# A score at the cut; predicted is 1 from here on.
CUT = 0.3
FEATURES = ("log_words", "word_bytes", "distinct_words", "repeated_neighbours", "symbols", "capitals", "digits",
            "exclamations", "sentence_marks", "line_breaks", "non_ascii")
_CLASSES = {"symbols": b"#*$%&|<>{}[]=_~^@\\/+", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
            "exclamations": b"!?", "sentence_marks": b".,;:", "line_breaks": b"\n", "non_ascii": bytes(range(128, 256))}


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text. Shares are of bytes or words; a text without words has zeros."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, owner = word_spans(data, offsets)
    words = np.bincount(owner, minlength=n)
    some = np.maximum(words, 1)
    hashes = span_hashes(FOLDED[data], starts, ends)
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    inside = owner[:-1] == owner[1:]
    pairs, pair_owner = pairs[inside], owner[:-1][inside]
    order = np.lexsort((pairs, pair_owner))
    p, po = pairs[order], pair_owner[order]
    again = (p[1:] == p[:-1]) & (po[1:] == po[:-1])
    columns = {"log_words": np.log1p(words), "word_bytes": np.bincount(owner, ends - starts, n) / some,
               "distinct_words": np.bincount(o[new], minlength=n) / some,
               "repeated_neighbours": np.bincount(po[1:][again], minlength=n) / some}
    for name, members in _CLASSES.items():
        among = np.zeros(256, bool)
        among[list(members)] = True
        at = np.flatnonzero(among[data])
        columns[name] = np.bincount(np.searchsorted(offsets, at, "right") - 1, minlength=n) / size
    return np.where(words[:, None] > 0, np.stack([columns[f] for f in FEATURES], 1), 0.0)


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` over whole texts."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i, j in runs_of_texts(offsets):
                x = features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, j - i), lists], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, features array<double>")


def preference_pairs(labelled: DataFrame, pairs_a_document: int) -> DataFrame:
    """Feature differences: each document meets ``pairs_a_document`` of the other label, in hashed order."""
    hashed = labelled.withColumn("place", F.xxhash64("doc_id"))
    ranked = running_total(hashed, ["label"], ["place", "doc_id"], F.lit(1), "rank")
    n0 = labelled.where("label = 0").count()
    good = ranked.where("label = 1").select("rank", F.col("features").alias("good"))
    poor = ranked.where("label = 0").select(F.col("rank").alias("at"), F.col("features").alias("poor"))
    k = F.explode(F.sequence(F.lit(0), F.lit(pairs_a_document - 1)))
    met = good.withColumn("k", k).withColumn("with", (F.col("rank") + F.col("k") * 7919) % max(n0, 1))
    return met.join(poor, F.col("with") == F.col("at")).select(
        F.zip_with("good", "poor", lambda a, b: a - b).alias("difference"), (F.col("rank") + F.col("k")).alias("turn"))


def quantile(rows: DataFrame, value: str, share: float) -> float:
    """The exact quantile of a column without nulls, between two values in proportion; no task holds all values."""
    ranked = global_ordinal(rows.select(value), [value], "rank")
    at = share * (rows.count() - 1)
    low, high = math.floor(at), math.ceil(at)
    found = {r["rank"]: r[value] for r in ranked.where(F.col("rank").isin(low, high)).collect()}
    return found[low] + (found[high] - found[low]) * (at - low)


def fit(labelled: DataFrame, pairs_a_document: int = 4) -> tuple[list[float], float]:
    """Weights per feature, and the score that divides good from poor.

    ``labelled`` has ``doc_id, features, label``. With one label only, or
    none, every weight is 0 and the cut lies below every score if label 1 is
    there or no label is, above every score otherwise.
    """
    poor, n = labelled.agg(F.avg(1 - F.col("label")), F.count(F.lit(1))).first()
    if not n or poor in (0.0, 1.0):
        return [0.0] * len(FEATURES), 1.0 if n and poor == 1.0 else -1.0
    # Half of the pairs are turned round, so that both outcomes occur.
    turned = F.col("turn") % 2 == 0
    pairs = preference_pairs(labelled, pairs_a_document).select(
        array_to_vector(F.when(turned, F.transform("difference", lambda d: -d)).otherwise(F.col("difference"))).alias(
            "features"), F.when(turned, 0.0).otherwise(1.0).alias("label"))
    model = LogisticRegression(fitIntercept=False, regParam=0.002, maxIter=40).fit(pairs)
    weights = [float(w) for w in model.coefficients]
    return weights, quantile(labelled.select(scored(weights).alias("score")), "score", float(poor))


def scored(weights: list[float]):
    """The Bradley-Terry score: the weighted sum of the features."""
    return F.aggregate(F.zip_with("features", F.array(*[F.lit(w) for w in weights]), lambda x, w: x * w), F.lit(0.0),
                       lambda a, b: a + b)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted``.

    ``docs`` needs ``doc_id, text``, ``labels`` needs ``doc_id, quality``;
    other columns are ignored. One document in five, by CRC-32 of its id, is
    held out and never trains. All other labelled documents train; rows with a
    null label are left out. Every document is scored from its whole text; null
    and empty texts have features of 0. An empty table gives no rows.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = with_features(docs).checkpoint()  # a few numbers per document: the texts are read once
    marks = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    labelled = known.where(fold != 0).join(marks.dropDuplicates(["doc_id"]), "doc_id").checkpoint()
    weights, cut = fit(labelled)
    odds = scored(weights) - F.lit(cut) + F.lit(math.log(CUT / (1 - CUT)))
    out = known.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-odds))).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
