"""Jobs over the text tables of a data folder: each reads whole tables and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (collocations, exact_copies, near_copies, ngram_scores, packing, personal_data, quality_ranking,
                            quality_rules, repeated_passages, site_lines, source_mixing)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what remains without the 200-byte passages that stand anywhere else, as counts and a digest."""
    return repeated_passages.passage_digests(repeated_passages.remove_repeats(_read(spark, data_dir, "documents")))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its stupid-backoff score under the n-gram counts of the whole corpus."""
    return ngram_scores.score(_read(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, over four-word shingles and a similarity of 0.8."""
    return near_copies.group_near_copies(_read(spark, data_dir, "documents"), shingle_words=4)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a packed document: its place, length and the CRC-32 of its token ids."""
    return packing.piece_digests(packing.pack(_read(spark, data_dir, "documents")))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its counts and whether the adaptive rules keep it."""
    return quality_rules.judge(_read(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its source's target size and how many of its words the mix takes."""
    return source_mixing.mix(_read(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which document of its group of equal texts stays."""
    return exact_copies.find_copies(_read(spark, data_dir, "documents"))


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a quality score learned from labelled documents."""
    return quality_ranking.classify(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def drop_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its text without the lines that its site repeats."""
    return site_lines.drop_site_lines(_read(spark, data_dir, "pages"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its e-mail addresses, IP addresses, card and phone numbers, and further identifiers found by context."""
    return personal_data.find_personal_data(_read(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words stand together most strongly."""
    return collocations.collocations(_read(spark, data_dir, "documents"))
