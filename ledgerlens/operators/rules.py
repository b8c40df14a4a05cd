"""Reconciliation rules: validation, and matching names against many regexes at once.

Rule lists are lookup tables kept by hand (an equipment catalog, a transport
rule sheet). They are collected to the driver
once, behind a size check, and turned into literal regex tests: every pattern
is compiled once per task instead of once per row pair, and a name is tested
against all rules in one projection. Large rule lists are split into chunks of
``CHUNK`` rules whose hits are unioned. Literal texts drawn from the data, which
can be any number, are matched by an equality join instead (:func:`containing`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import CASE_INSENSITIVE

# Rules tested in one projection; more rules are split into several projections.
CHUNK = 200
# Characters in a piece under which a literal text is filed.
PIECE = 3
# Largest rule list collected to the driver.
MAX_RULES = 100_000

RADIO = "radio"
TRANSPORT = "transport"


@dataclass(frozen=True)
class Rule:
    family: str
    entry_no: int
    rule_name: str
    observed_pattern: str
    ledger_pattern: str


class RuleListError(ValueError):
    """Raised when a rule family has no usable rule or is too large to collect."""


VALIDATION_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("entry_no", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("observed_pattern", T.StringType()),
    T.StructField("ledger_pattern", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def radio_rule_rows(catalog: DataFrame) -> DataFrame:
    """Catalog entries as radio rules: the pattern names the rule and serves both sides."""
    return catalog.select(
        F.lit(RADIO).alias("family"), F.col("entry_no").cast("bigint").alias("entry_no"),
        F.col("pattern").alias("rule_name"), F.col("pattern").alias("observed_pattern"),
        F.col("pattern").alias("ledger_pattern"))


def transport_rule_rows(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.lit(TRANSPORT).alias("family"), F.col("entry_no").cast("bigint").alias("entry_no"),
        "rule_name", "observed_pattern", "ledger_pattern")


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise RuleListError(f"{what} has more than {MAX_RULES} entries")
    return rows


def _blank(pattern: str) -> Column:
    return F.coalesce(F.col(pattern), F.lit("")).rlike(r"(?U)\A[\s\x1c-\x1f]*\z")


def _compiles(pattern: str) -> Column:
    """Whether the engine that will run the pattern, Java's, compiles it."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                         F.concat(F.lit(CASE_INSENSITIVE), F.col(pattern))).isNotNull()


def validate_rules(*rule_rows: DataFrame) -> DataFrame:
    """Mark each entry of one or more rule lists of any length accepted or rejected with the first reason.

    Reasons, in order: ``blank_pattern`` (a pattern is null or white space),
    ``invalid_regex`` (a pattern does not compile), ``duplicate_name`` (an
    earlier entry of the same family carries the same name).
    """
    patterns = ("observed_pattern", "ledger_pattern")
    rows = reduce(DataFrame.unionByName, rule_rows)
    tested = rows.select("*", (_blank(patterns[0]) | _blank(patterns[1])).alias("_blank"),
                         (_compiles(patterns[0]) & _compiles(patterns[1])).alias("_compiles"))
    same_name = Window.partitionBy("family", "rule_name").orderBy("entry_no", *patterns)
    reason = F.when(F.col("_blank"), "blank_pattern").when(~F.col("_compiles"), "invalid_regex").when(
        F.col("_nth") > 1, "duplicate_name")
    return tested.withColumn("_nth", F.row_number().over(same_name)).withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()).select(*VALIDATION_SCHEMA.fieldNames()).to(VALIDATION_SCHEMA)


def validated_rows(rule_rows: DataFrame) -> list[tuple]:
    """The rows of :func:`validate_rules`, collected (bounded), in family and entry order."""
    rows = _collect_bounded(validate_rules(rule_rows), "rule list")
    return [tuple(r) for r in sorted(rows, key=lambda r: (r.family, r.entry_no))]


def accepted_from_rows(rows: list[tuple], family: str) -> list[Rule]:
    """Accepted rules of one family in entry order; a family without any is an error."""
    out = [Rule(r[0], r[1], r[2], r[3], r[4]) for r in rows if r[0] == family and r[5]]
    if not out:
        raise RuleListError(f"no accepted {family} rule")
    return sorted(out, key=lambda r: r.entry_no)


def _pieces(text: Column, sizes: Sequence[int]) -> Column:
    """The distinct substrings of the given sizes."""
    def cut(n: int) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, F.lit(n)))
        return F.when(F.length(text) >= n, every).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(F.array().cast("array<string>"), *[cut(n) for n in sizes]))


def containing(texts: DataFrame, text_col: str, parts: DataFrame, part_col: str) -> DataFrame:
    """Join each row of ``texts`` with every row of ``parts`` whose text it contains, ignoring case.

    Every part is filed under its rarest piece of three characters (a shorter
    part under itself). A text is tested only against the parts filed under a
    piece that it holds, so the work grows with the length of the texts, not
    with that of the parts or the number of pairs. Each distinct text is
    matched once. Each pair comes once. Nulls match nothing; every text
    contains the empty one.
    """
    sought = parts.withColumn("_part", F.upper(part_col)).where("_part is not null")
    size = F.least(F.length("_part"), F.lit(PIECE))
    sizes = sorted(r[0] for r in sought.select(size).distinct().collect())  # at most PIECE + 1 values
    names = texts.select(F.upper(text_col).alias("_name")).where("_name is not null").distinct()
    held = names.select("_name", F.explode(_pieces(F.col("_name"), sizes)).alias("_piece"))
    often = held.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    own = F.when(F.length("_part") > PIECE, _pieces(F.col("_part"), [PIECE])).otherwise(F.array("_part"))
    # A part with a piece that no text holds can still be filed under another; the test below decides.
    filed = sought.select("_part").distinct().select("_part", F.explode(own).alias("_piece")).join(often, "_piece").groupBy(
        "_part").agg(F.min(F.struct("_n", "_piece"))["_piece"].alias("_piece"))
    pairs = held.join(filed, "_piece").where(F.col("_name").contains(F.col("_part"))).select("_name", "_part")
    return texts.withColumn("_name", F.upper(text_col)).join(pairs, "_name").join(sought, "_part").drop("_name", "_part")


def _hits(name: Column, patterns: Sequence[tuple[int, str]]) -> Column:
    tests = [F.when(name.rlike(CASE_INSENSITIVE + p), F.lit(i)) for i, p in patterns]
    return F.array_compact(F.array(*tests))


def tag_matches(names: DataFrame, name_col: str, patterns: Sequence[tuple[int, str]],
                out_col: str = "rule_idx") -> DataFrame:
    """One row per (input row, pattern) where the pattern finds a match in the name.

    Null names match nothing. Patterns are literal regexes searched without
    anchoring, ignoring case (Cyrillic too).
    """
    name = F.col(name_col)
    parts = []
    for start in range(0, len(patterns), CHUNK):
        chunk = patterns[start:start + CHUNK]
        parts.append(names.where(name.isNotNull()).select("*", F.explode(_hits(name, chunk)).alias(out_col)))
    if not parts:
        return names.where(F.lit(False)).withColumn(out_col, F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, parts)


def lookup(index: Column, values: Sequence[str]) -> Column:
    """values[index] for a 0-based integer column, as a literal array lookup (no join)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)
