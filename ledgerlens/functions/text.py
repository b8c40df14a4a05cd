"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; the one exception is :func:`nfkc_spacing_folded`, which needs
Unicode normalisation that Spark SQL lacks and runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex flags: case-insensitive with Unicode case folding (so Cyrillic
# letters match across case) and Unicode character classes (so \s also
# matches a no-break space and \w covers Cyrillic).
CASE_INSENSITIVE = "(?iU)"

# The text that marks a stock line or a transfer without an asset number.
STOCK_MARKER = "ТМЦ"

# Condition values written on install sheets: new material, used material.
CONDITION_NEW = "новое"
CONDITION_USED = "б/у"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def site_key(c: str | Column) -> Column:
    """Site or warehouse code as compared across sources: trimmed, upper case."""
    return F.upper(strip_space(c))


def regex_search(c: str | Column, pattern: str) -> Column:
    """Unanchored, case-insensitive (Cyrillic too) regex search; null never matches.

    The pattern is a literal, so Spark compiles it once per task.
    """
    return F.coalesce(col_of(c).rlike(CASE_INSENSITIVE + pattern), F.lit(False))


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test; null never matches."""
    return regex_search(c, re.escape(text))


# Text that reads as the number 0. A cast would also accept '0d' and '0f'.
_ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?$"


def is_main_record(sub_number: str | Column) -> Column:
    """Sub-number 0 marks the main asset record; '0', '0.0' and '000' all qualify."""
    return F.coalesce(strip_space(sub_number).rlike(_ZERO_TEXT), F.lit(False))


# Quantity text accepted as a number: optional minus sign, digits, and an
# optional decimal point followed by at most three digits.
_QUANTITY_TEXT = r"^-?[0-9]+(\.[0-9]{0,3})?$"


def typed_quantity(text: str | Column) -> Column:
    """Quantity typed in a sheet cell as decimal(18,3); anything unreadable is null."""
    t = strip_space(text)
    return F.when(t.rlike(_QUANTITY_TEXT), t.try_cast("decimal(18,3)"))


def unit_count(text: str | Column) -> Column:
    """Units a stock line expands to: n for a whole n >= 0, null when the line is rejected."""
    q = typed_quantity(text)
    return F.when((q >= 0) & (q == F.floor(q)), q.cast("bigint"))


def literal_alternation(entries: Sequence[str]) -> str:
    """One regex that finds any of the entries taken as literal text.

    Java's alternation is leftmost-first: the earliest start wins, and at the
    same start the entry listed first wins, which is the catalog's order rule.
    """
    return CASE_INSENSITIVE + "(" + "|".join(re.escape(e) for e in entries) + ")"


def leftmost_label(c: str | Column, entries: Sequence[str]) -> Column:
    """The leftmost catalog entry found in the text, spelled as in the text; null if none."""
    if not entries:
        return F.lit(None).cast("string")
    return F.regexp_substr(col_of(c), F.lit(literal_alternation(entries)))


def leftmost_entry(c: str | Column, entries: Sequence[str]) -> Column:
    """Like :func:`leftmost_label` but returns the catalog entry as written in the catalog.

    Case-insensitive equality picks the entry; the first listed entry wins ties.
    The found text is looked up in a literal map, so the search runs once.
    """
    return entry_lookup(leftmost_label(c, entries), {e: e for e in entries})


def entry_lookup(label: Column, values: dict[str, object]) -> Column:
    """The value of the first key equal to ``label`` ignoring case, from a literal map; null if none."""
    first: dict[str, object] = {}
    for k, v in values.items():
        first.setdefault(k.upper(), v)
    if not first:
        return F.lit(None)
    pairs = [x for k, v in first.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), F.upper(label))


def _make_folder():
    # Built inside a function so that the UDF and its helper are shipped to
    # the executors by value: executors need no installed copy of this package.
    def fold_series(s: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        def fold(v):
            if v is None:
                return None
            v = _ud.normalize("NFKC", v)
            v = _re.sub(r"\s+", " ", v).strip()
            return v.lower()

        return s.map(fold)

    return F.pandas_udf(fold_series, T.StringType())


nfkc_spacing_folded = _make_folder()
nfkc_spacing_folded.__doc__ = (
    "NFKC-normalised text, every run of white space collapsed to one blank, trimmed, lower-cased.")
