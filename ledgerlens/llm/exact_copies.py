"""Exact deduplication with a stream whose keyed state remembers every text seen.

Documents enter the stream as digests. The stream's state, kept on disk by
RocksDB and in the shared folder, has one entry per digest and never expires:
the identifier of the document that stays, the file that holds its text, and
the number of copies. A later run over the same state continues where the last
one ended. Documents that hit an entry are compared with the stored text byte
by byte, so an accidental equality of digests merges nothing.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.storage import shared_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# State on disk, closed after each batch: a job that ends with its input needs no store kept open.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember(spark: SparkSession, incoming: str, state: str, files_a_batch: int | None = None) -> DataFrame:
    """Run the stream over new digest files and return the state: ``digest, keep_id, keep_file, n``.

    ``incoming`` holds Parquet files with ``doc_id, digest, file``. ``state``
    keeps the stream's checkpoint and the entries that each batch changed;
    both survive the loss of executors, and files already seen are skipped.
    """
    kinds = spark.read.parquet(incoming).schema
    stream = spark.readStream.schema(kinds)
    if files_a_batch:
        stream = stream.option("maxFilesPerTrigger", files_a_batch)
    entries = stream.parquet(incoming).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("keep"), F.count(F.lit(1)).alias("n"))
    changed = os.path.join(state, "entries")

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changed, f"batch={number}"))

    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        entries.writeStream.outputMode("update").foreachBatch(save).option(
            "checkpointLocation", os.path.join(state, "stream")).trigger(availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    latest = spark.read.parquet(changed).groupBy("digest").agg(F.max_by(F.struct("keep", "n"), "batch").alias("e"))
    return latest.select("digest", F.col("e.keep.doc_id").alias("keep_id"), F.col("e.keep.file").alias("keep_file"), "e.n")


def _digest(text: Column, bits: int) -> Column:
    return F.substring(sha256_of(text), 1, bits // 4)


def _texts_of(docs: DataFrame, digests: DataFrame, digest_bits: int) -> DataFrame:
    """``doc_id, digest, text`` of the documents whose digest is listed."""
    texts = docs.select("doc_id", folded(F.col("text")).alias("text")).withColumn("digest", _digest(F.col("text"), digest_bits))
    return texts.join(digests.select(F.col("digest").alias("listed")), F.col("digest") == F.col("listed"), "left_semi")


def _earlier_texts(before: DataFrame, incoming: DataFrame) -> DataFrame:
    """``doc_id, digest, text, n`` per text of earlier runs whose digest comes in again, read from its file."""
    spark = before.sparkSession
    groups = before.join(incoming.select(F.col("digest").alias("again")), F.col("digest") == F.col("again"), "left_semi").groupBy(
        "digest", "text_sha256").agg(F.max(F.struct("doc_id", "file")).alias("last"), F.count(F.lit(1)).alias("n")).select(
        "digest", "text_sha256", "last.*", "n").checkpoint()
    files = [unquote(r.file) for r in groups.select("file").distinct().collect()]
    if not files:
        return groups.select("doc_id", "digest", F.lit("").alias("text"), "n")
    stored = spark.read.parquet(*files).select(folded(F.col("text")).alias("text")).withColumn(
        "text_sha256", sha256_of(F.col("text")))
    return groups.join(stored, "text_sha256").dropDuplicates(["text_sha256"]).select("doc_id", "digest", "text", "n")


def colliding(texts: DataFrame) -> DataFrame:
    """Digests that were hit by a text with other bytes than the stored one.

    All texts of a digest are equal if the smallest is the largest. Tasks
    combine their copies first, so a large group of copies meets nowhere.
    """
    return texts.groupBy("digest").agg(
        F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select("digest")


def find_copies(docs: DataFrame, state: str | None = None, files_a_batch: int | None = None,
                digest_bits: int = 256) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256, keep_file``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Of equal texts the one with the largest ``doc_id`` stays. ``docs``
    needs ``doc_id, text``; other columns are ignored. Rows that repeat with
    the same id and text share one verdict and count in ``group_size``. An
    empty table gives no rows. ``state`` names a folder for the stream's state
    in storage shared by the cluster; by default each call starts a new one
    below ``spark.checkpoint.dir``. Over a named state, ``docs`` must come from
    Parquet files that stay in place: later runs compare their texts with those.
    """
    spark = docs.sparkSession
    run = uuid.uuid4().hex
    work = state or os.path.join(shared_dir(spark), "exact-copies", run)
    # All runs over a state share this folder, as a stream can only continue over the folder it began with.
    digests = os.path.join(work, "digests")
    docs.select("doc_id", sha256_of(folded(F.col("text"))).alias("text_sha256"), F.input_file_name().alias("file")).select(
        "*", F.substring("text_sha256", 1, digest_bits // 4).alias("digest"), F.lit(run).alias("run")).write.mode(
        "append").parquet(digests)
    incoming = spark.read.parquet(digests).where(F.col("run") == run)
    earlier = _earlier_texts(spark.read.parquet(digests).where(F.col("run") != run), incoming) if state else None
    entries = remember(spark, digests, os.path.join(work, "state"), files_a_batch)

    def texts(listed: DataFrame) -> DataFrame:
        own = _texts_of(docs, listed, digest_bits).withColumn("n", F.lit(1).cast("bigint"))
        return own if earlier is None else own.unionByName(earlier.join(listed.select("digest"), "digest", "left_semi"))

    found = incoming.select("doc_id", "digest", "text_sha256").join(entries, "digest")
    mixed = colliding(texts(entries.where("n > 1"))).checkpoint()
    if not mixed.isEmpty():
        found = _regrouped(found, texts(mixed))
    return found.select("doc_id", "keep_id", F.col("n").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "keep_file")


def _regrouped(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Group documents whose digest stands for several texts by their whole texts instead."""
    groups = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("own_keep"), F.sum("n").alias("own_n"))
    own = groups.select(sha256_of(F.col("text")).alias("of_text"), "own_keep", "own_n")
    apart = F.col("of_text").isNotNull()
    return found.join(own, F.col("text_sha256") == F.col("of_text"), "left").select(
        "doc_id", F.when(apart, F.col("own_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(apart, F.col("own_n")).otherwise(F.col("n")).alias("n"), "text_sha256",
        F.when(~apart, F.col("keep_file")).alias("keep_file"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    stays = find_copies(docs).where("kept").select(F.col("doc_id").alias("of_doc")).distinct()
    return docs.join(stays, docs.doc_id.eqNullSafe(stays.of_doc), "left_semi")
