"""Quality rules with thresholds that adapt to each language and source.

Each document gets a few measures (symbols, capitals, word length, repeated
lines). For every language and source a quantile sketch of each measure tells
what is usual there; a document far outside is rejected. Sketches are
mergeable: groups with few documents use the merged sketch of their language,
and languages with few documents the merged sketch of the corpus.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5


@dataclass(frozen=True)
class Measure:
    """How far above the usual range a document's value may lie.

    The limit is the third quartile plus ``fences`` times the quartile range
    (``least_range`` at least), plus ``short_text`` / sqrt(words): averages
    over few words scatter more.
    """

    value: Column
    least_range: float
    short_text: float
    fences: float = 4.0


def measures() -> dict[str, Measure]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": Measure(F.col("n_symbols") / chars, 0.005, 0.2),
        "capital_share": Measure(F.col("n_capitals") / chars, 0.04, 0.6),
        "word_length": Measure(F.col("word_chars") / words, 0.4, 12.0),
        "dup_line_share": Measure(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.08, 0.5),
    }


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times within one expression."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words covered by 5-word windows that occur at least twice in the array, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            same = lambda p, j, step: F.coalesce(F.get(pairs, j + step)["h"] == p["h"], F.lit(False))
            marked = F.transform(pairs, lambda p, j: F.when(same(p, j, 1) | ((j > 0) & same(p, j, -1)), p["i"]))
            return F.array_sort(F.array_compact(marked))

        # A window covers its words up to where the next repeated window starts.
        return _let(_let(by_hash, repeated), lambda at: F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    def windows(hashes: Column) -> Column:
        every = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(every, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(word_hashes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: counts of words, symbols, capitals, lines and repetitions over the whole text."""
    text = F.coalesce("text", F.lit(""))
    spaces = " " * len(WHITE_SPACE)
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, spaces), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    one = docs.select("doc_id", "lang", "source", F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
                      _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, CAPITALS).alias("n_capitals"),
                      _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(
                          F.array_distinct(x))).alias("dup"))).alias("lines"),
                      _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias(
                          "repeated"))).alias("words"))
    long = lambda c, name: F.col(c).cast("bigint").alias(name)
    return one.select("doc_id", "lang", "source", long("words.n", "n_words"), long("word_chars", "word_chars"),
                      long("n_symbols", "n_symbols"), long("lines.dup", "n_dup_lines"),
                      long("words.repeated", "n_repeat_words"), long("lines.n", "n_lines"),
                      long("n_capitals", "n_capitals"))


def adaptive_limits(counts: DataFrame, least_docs: int = 200) -> DataFrame:
    """Quartiles of every measure per ``lang, source``, from quantile sketches.

    Sketches are built per language and source, then merged per language and
    over the corpus, so the texts are read once. A group with fewer than
    ``least_docs`` documents takes the quartiles of the next wider group.
    """
    names = list(measures())
    fine = counts.where("n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names])
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names]]

    def quartiles(df: DataFrame, *keys: str) -> DataFrame:
        ranks = F.array(F.lit(0.25), F.lit(0.75))
        return df.select(*keys, F.struct(F.col("n"), *[F.kll_sketch_get_quantile_double(n, ranks).alias(n)
                                                       for n in names]).alias("q"))

    by_lang = quartiles(fine.groupBy("lang").agg(*merge), "lang").select(F.col("lang").alias("l"), F.col("q").alias("lq"))
    overall = quartiles(fine.agg(*merge)).select(F.col("q").alias("cq"))
    at = quartiles(fine, "lang", "source").join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(
        F.broadcast(overall))  # one row
    use = F.when(F.col("q.n") >= least_docs, F.col("q")).when(F.col("lq.n") >= least_docs, F.col("lq")).otherwise(
        F.col("cq"))
    return at.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), use.alias("usual"))


def accepted(docs: DataFrame, least_docs: int = 200) -> DataFrame:
    """The documents that :func:`judge` keeps, with their columns unchanged."""
    good = judge(docs, least_docs).where("kept").select(F.col("doc_id").alias("of_doc"))
    return docs.join(good, docs.doc_id.eqNullSafe(good.of_doc), "left_semi")


def judge(docs: DataFrame, least_docs: int = 200) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the names of the ``broken`` limits.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.
    A null text counts as empty. ``base_failed``: fewer than ten words, or
    more than a fifth of the words in repeated five-word windows. Other
    documents are kept unless a measure lies above the limit of their language
    and source (nulls form groups of their own). Repeated rows are judged
    alike; an empty table gives no rows.

    The counts (a few numbers per document) are checkpointed, so that the
    texts are read once for both the sketches and the verdicts.
    """
    each = measures()
    counts = text_counts(docs).withColumns({n: m.value for n, m in each.items()}).checkpoint()
    limits = adaptive_limits(counts, least_docs)
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(
        F.col("of_source")), "left")

    def above(name: str, m: Measure) -> Column:
        low, high = (F.col(f"usual.{name}")[k] for k in (0, 1))
        return F.col(name) > high + m.fences * F.greatest(high - low, F.lit(m.least_range)) + m.short_text / F.sqrt(
            F.greatest("n_words", F.lit(1)))

    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(above(n, m), F.lit(n)) for n, m in each.items()]))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), broken.alias("broken")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken")
