"""Personal data in texts: known formats, and identifiers that stand where known ones usually do.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their format. They are the seeds of a graph between values (what an
identifier says) and patterns (the words around it). A pattern is trusted when
nearly all values seen there are known, and a value is accepted when trusted
patterns surround it; a few rounds of this find identifiers that no format
describes, such as a phone number without its country code after "call me at".

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Matches begin where a run begins or the last match ended, so a long run is not tried from each of its characters.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_UP_TO_255 = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
# What may be an identifier at all: something around an @, or seven digits and more, whole or in groups.
_AROUND_AT = r"[^\s<>()\[\]\"',;:@]"
NUMBERS = r"(?<![\p{L}0-9])(?:[0-9]{7,19}+|[0-9]{1,6}+(?:[ ().\/-]{1,3}+[0-9]{1,6}+){1,8}+)(?![\p{L}0-9])"
ADDRESSES_AND_NUMBERS = rf"(?<!{_AROUND_AT}){_AROUND_AT}++@{_AROUND_AT}++|{NUMBERS}"
TRUSTED = 0.8
ROUNDS = 3
_CHUNK = 256
_SPREAD = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times within one expression."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each number and all before it. Chunks keep the copying of growing arrays short."""
    last = lambda a: F.element_at(a, -1)
    grow = lambda xs, first: F.aggregate(xs, F.array(first), lambda a, x: F.concat(a, F.array(combine(last(a), x))))
    within = lambda xs: grow(F.slice(xs, 2, _CHUNK), xs[0])
    starts = F.sequence(F.lit(1), F.size(values), F.lit(_CHUNK))
    chunks = F.transform(starts, lambda i: within(F.slice(values, i, _CHUNK)))

    def joined(parts: Column) -> Column:
        ends = F.transform(parts, last)
        return _let(grow(F.slice(ends, 2, F.size(ends)), ends[0]), lambda before: F.flatten(F.transform(
            parts, lambda part, i: F.when(i == 0, part).otherwise(F.transform(part, lambda x: combine(before[i - 1], x))))))

    return F.when(F.size(values) > 0, _let(chunks, joined)).otherwise(F.slice(values, 1, 0))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: ``start, end, text`` in code points, with the text ``before`` and ``after`` each."""
    def located(found: Column) -> Column:
        def placed(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.when(i > 0, F.length(
                F.get(found, i - 1))).otherwise(0)).cast("bigint"))
            return _let(_running(steps, lambda a, b: a + b), lambda starts: F.transform(found, lambda m, i: F.struct(
                starts[i].alias("start"), (starts[i] + F.length(m)).alias("end"), m.alias("text"),
                F.right(gaps[i], F.lit(60)).alias("before"), F.left(gaps[i + 1], F.lit(40)).alias("after"))))

        return _let(F.split(text, pattern), placed)

    # Most texts hold no match and are not split.
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _is_valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(text)).between(12, 19), _passes_luhn(_digits(text))).otherwise(False)
    return F.length(_digits(text)).between(9, 15) if kind == "phone" else F.lit(True)


def _value(text: Column) -> Column:
    """What an identifier says: an address in lower case without marks at its end, four numbers with dots, or digits."""
    return F.when(text.contains("@"), F.lower(F.regexp_replace(text, r"[^\p{L}0-9]+$", ""))).when(
        text.rlike(r"^[0-9]+(\.[0-9]+){3}$"), text).otherwise(_digits(text))


def _formatted(text: Column) -> Column:
    """Identifiers in the known formats, in order of start and kind: ``start, kind, end, value``."""
    def of_kind(no: int, kind: str) -> Column:
        may_hold = text.contains({"email": "@", "phone": "+", "ip": "."}.get(kind, ""))
        valid = F.filter(F.coalesce(F.when(may_hold, _matches(text, FORMATS[kind])), F.array()), lambda m: _is_valid(kind, m["text"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(no).alias("kind"), m["end"].alias("end"),
                                                     _value(m["text"]).alias("value")))

    spans = [of_kind(no, kind) for no, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*spans))


def _patterns(match: Column) -> Column:
    """The words around a match: the two before it, and the ones on both sides."""
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+"), F.lit(0))
    return _let(F.concat(F.array(F.lit("^"), F.lit("^")), words(match["before"])), lambda left: F.array(
        F.concat_ws(" ", F.element_at(left, -2), F.element_at(left, -1), F.lit("_")),
        F.concat_ws(" ", F.element_at(left, -1), F.lit("_"), F.coalesce(F.get(words(match["after"]), F.lit(0)), F.lit("$")))))


def _candidates(text: Column, formatted: Column) -> Column:
    """What may be an identifier: ``start, end, value, patterns``, and whether it is ``free`` of known formats."""
    def marked(found: Column) -> Column:
        # Known spans have numbers from 0 on and candidates -1, so that after sorting each can look to both sides.
        both = F.array_sort(F.concat(
            F.transform(formatted, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(-1).alias("no"))),
            F.transform(found, lambda m, i: F.struct(m["start"].alias("start"), m["end"].alias("end"), i.alias("no")))))

        def free(spans: Column) -> Column:
            ends = _running(F.transform(spans, lambda s: F.when(s["no"] < 0, s["end"]).otherwise(F.lit(0))), F.greatest)
            later = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(s["no"] < 0, s["start"]).otherwise(
                F.lit(2**62)))), F.least))
            return _let(F.struct(ends.alias("ends"), later.alias("later")), lambda x: F.transform(F.filter(F.transform(
                spans, lambda s, i: F.struct(s["no"].alias("no"), ((x["ends"][i] <= s["start"]) & (
                    x["later"][i] >= s["end"])).alias("free"))), lambda s: s["no"] >= 0), lambda s: s["free"]))

        return _let(_let(both, free), lambda is_free: F.transform(found, lambda m, i: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), _value(m["text"]).alias("value"),
            _patterns(m).alias("patterns"), is_free[i].alias("free"))))

    matches = F.when(text.contains("@"), _matches(text, ADDRESSES_AND_NUMBERS)).otherwise(_matches(text, NUMBERS))
    found = F.filter(F.coalesce(matches, F.array()), lambda m: m["text"].contains("@") | (F.length(_digits(m["text"])) >= 7))
    return _let(found, lambda f: F.when(F.size(f) > 0, marked(f)))


def _fits(kind: Column, value: Column) -> Column:
    """Whether a value could be of a kind at all."""
    n = F.length(value)
    is_address, is_dotted = value.contains("@"), value.contains(".") & ~value.contains("@")
    return F.when(kind == 0, is_address).when(kind == 1, is_dotted).when(is_address | is_dotted, F.lit(False)).otherwise(
        F.when(kind == 2, n.between(12, 19)).otherwise(n.between(7, 15)))


def learn_values(seen: DataFrame, seeds: DataFrame, trusted: float = TRUSTED, rounds: int = ROUNDS) -> DataFrame:
    """Known and discovered values: ``value, kind, score``.

    ``seen`` has a row ``pattern, value`` for each distinct pair, ``seeds`` one row ``value, kind`` for each known
    value. A round scores each pattern by the lower end of the 95% interval (Wilson) for the share of its values
    that are of its commonest kind, so a pattern seen a few times is never trusted. Values at trusted patterns
    score by 1 - product(1 - pattern score) and count from the next round on, by their score.
    """
    known = seeds.withColumn("score", F.lit(1.0))
    # A word can stand before a large share of all values. Its rows are spread, and its score is copied to each share.
    seen = seen.withColumn("share", F.pmod(F.xxhash64("value"), F.lit(_SPREAD))).checkpoint()
    for _ in range(rounds):
        totals = seen.join(known, "value", "left").groupBy("pattern").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(f"k{k}")
                                            for k in range(len(KINDS))])
        most = F.greatest(*[F.struct(F.col(f"k{k}").alias("hits"), F.lit(-k).alias("kind")) for k in range(len(KINDS))])
        share, z = F.col("most.hits") / F.col("n"), 1.96
        low = (share + z * z / (2 * F.col("n")) - z * F.sqrt(share * (1 - share) / F.col("n") + z * z / (
            4 * F.col("n") * F.col("n")))) / (1 + z * z / F.col("n"))
        good = totals.withColumn("most", most).select("pattern", (-F.col("most.kind")).alias("kind"), low.alias("trust")).where(
            F.col("trust") >= trusted)
        spread = good.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
        doubt = F.greatest(1 - F.col("trust"), F.lit(1e-9))
        found = seen.join(spread, ["pattern", "share"]).where(_fits(F.col("kind"), F.col("value"))).groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(doubt)))).alias("score")).groupBy("value").agg(
            F.max(F.struct("score", (-F.col("kind")).alias("kind"))).alias("best")).select(
            "value", (-F.col("best.kind")).alias("kind"), "best.score")
        known = seeds.withColumn("score", F.lit(1.0)).unionByName(found.join(seeds, "value", "left_anti")).checkpoint()
    return known


def find_personal_data(docs: DataFrame, trusted: float = TRUSTED) -> DataFrame:
    """Per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_discovered``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. The counts and ``base_sha256`` cover identifiers in
    the known formats; ``spans`` also lists discovered ones, as ``kind:start:end`` in order of start and kind,
    joined by commas. Positions count code points from 0; the end is exclusive. A discovered span overlaps no known one.

    A null text is empty. Rows that repeat are judged alike, and their values count once for a pattern. An empty
    table gives no rows. Texts are read once; what is found in them is checkpointed.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", _let(_formatted(text), lambda known: F.struct(
        known.alias("known"), _candidates(text, known).alias("candidates"))).alias("found")).select("doc_id", "found.*").checkpoint()
    # Checkpointed rows keep their numbers.
    found = found.withColumn("row", F.monotonically_increasing_id())
    seeds = found.select(F.explode("known").alias("s")).groupBy("s.value").agg(F.min("s.kind").alias("kind"))
    seen = found.select(F.explode("candidates").alias("c")).select(F.explode("c.patterns").alias("pattern"), "c.value").distinct()
    values = learn_values(seen, seeds, trusted)
    # Nothing is looked up for identifiers that are known already.
    free = found.select("row", F.explode(F.filter("candidates", lambda c: c["free"])).alias("c"))
    more = free.join(values, F.col("c.value") == F.col("value")).groupBy(F.col("row").alias("of_row")).agg(F.collect_list(
        F.struct("c.start", "kind", "c.end")).alias("more"))
    joined = found.join(more, F.col("row") == F.col("of_row"), "left")
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    count = lambda no: F.size(F.filter("known", lambda s: s["kind"] == no)).cast("bigint")
    every = F.when(F.col("more").isNull(), known).otherwise(F.array_sort(F.concat(known, "more")))
    return joined.select("doc_id", *[count(no).alias(f"n_{kind}") for no, kind in enumerate(KINDS)],
                         F.sha2(listed(known), 256).alias("base_sha256"), listed(every).alias("spans"),
                         F.coalesce(F.size("more"), F.lit(0)).cast("bigint").alias("n_discovered"))
