"""Chat formatting: turn rows become one training string per conversation, with a loss flag per segment.

A declarative template names the control strings around each role's text,
which roles the loss covers, and the allowed order of roles as the transitions
of a finite-state machine. Control strings inside texts are escaped so that
the formatted string can be read back without loss.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Control strings per role, plus the role order as ``{(state, role): next state}``.

    Roles that the template does not name are written between the strings of
    ``other``, with the role's name before ``other_name_end``. Such a turn
    makes the conversation ill-formed but never loses text.
    """

    roles: dict[str, Role]
    transitions: dict[tuple[str, str], str]
    start: str = "start"
    accepting: tuple[str, ...] = ("answered",)
    other: Role = field(default=Role("<s>[ROLE]", "[/ROLE]"))
    other_name_end: str = "[SAYS]"

    def control_strings(self) -> list[str]:
        every = [s for r in (*self.roles.values(), self.other) for s in (r.opening, r.closing)]
        return list(dict.fromkeys([*every, self.other_name_end]))


INSTRUCT = Template(
    roles={
        "system": Role("<s>[SYS]", "[/SYS]"),
        "user": Role("<s>[INST]", "[/INST]"),
        "assistant": Role("<s>[ANSWER]", "</s>", loss=True),
    },
    transitions={
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
)

# Every control string holds one of these, so breaking them inside a text is enough.
_BREAK = "\\"


def _marks(template: Template) -> list[str]:
    """The bracketed parts of the control strings, such as ``[INST]`` and ``</s>``."""
    return list(dict.fromkeys(m for s in template.control_strings() for m in re.findall(r"\[[^\]]*\]|<[^>]*>", s)))


def escape(text: Column, template: Template) -> Column:
    """Double each backslash, then put one after the first character of each mark: ``[INST]`` is ``[\\INST]``."""
    out = F.replace(text, F.lit(_BREAK), F.lit(_BREAK * 2))
    for m in _marks(template):
        out = F.replace(out, F.lit(m), F.lit(m[0] + _BREAK + m[1:]))
    return out


def unescape(text: Column, template: Template) -> Column:
    """The inverse of :func:`escape`: a single backslash after a mark's first character can only come from it."""
    out = text
    for m in _marks(template):
        out = F.replace(out, F.lit(m[0] + _BREAK + m[1:]), F.lit(m))
    return F.replace(out, F.lit(_BREAK * 2), F.lit(_BREAK))


def _segments(turn: Column, template: Template) -> Column:
    """A turn as three segments: opening, text, closing. Only the text of a loss role counts for the loss."""
    def three(opening: Column, closing: str, loss: bool) -> Column:
        plain = F.lit(False)
        return F.array(F.struct(opening.alias("text"), plain.alias("loss")),
                       F.struct(escape(turn["text"], template).alias("text"), F.lit(loss).alias("loss")),
                       F.struct(F.lit(closing).alias("text"), plain.alias("loss")))

    other = F.concat(F.lit(template.other.opening), escape(turn["role"], template), F.lit(template.other_name_end))
    out = three(other, template.other.closing, template.other.loss)
    for name, r in template.roles.items():
        out = F.when(turn["role"] == name, three(F.lit(r.opening), r.closing, r.loss)).otherwise(out)
    return out


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, final_state, well_formed``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken in the order of ``turn``; equal or null turn numbers (nulls
    first) are ordered by role and text. Repeated rows are kept as turns. A
    null text or role counts as empty. A null ``conv_id`` is a conversation of
    its own. ``segments`` is an array of (text, loss); ``formatted`` joins
    their texts. A conversation whose roles break the template's order is
    still formatted whole, with ``final_state`` 'invalid' and ``well_formed``
    false. An empty table gives no rows.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.transitions.items()
                           for x in (f"{state} {role}", after)])
    state = F.aggregate("turns", F.lit(template.start), lambda s, t: F.coalesce(
        F.element_at(moves, F.concat_ws(" ", s, t["role"])), F.lit("invalid")))
    out = talks.select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
                       state.alias("final_state"))
    return out.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias(
        "formatted"), "final_state", F.col("final_state").isin(*template.accepting).alias("well_formed"))


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted string back into its turns: array of (role, text), unescaped."""
    openings = [(n, r.opening, r.closing) for n, r in template.roles.items()]
    every = [*openings, ("", template.other.opening, template.other.closing)]
    either = lambda strings: "|".join(re.escape(s) for s in dict.fromkeys(strings))
    pattern = f"(?s)({either(o for _, o, _ in every)})(.*?)({either(c for _, _, c in every)})"
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(1)).alias("opening"),
                         F.regexp_extract_all(formatted, F.lit(pattern), F.lit(2)).alias("body"))

    def turn(x: Column) -> Column:
        end = F.lit(template.other_name_end)
        name = F.substring_index(x["body"], template.other_name_end, 1)
        said = F.substring(x["body"], F.length(name) + F.length(end) + 1, F.length(x["body"]))
        known = x["opening"] != template.other.opening
        role = unescape(name, template)
        for n, opening, _ in openings:
            role = F.when(x["opening"] == opening, F.lit(n)).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.when(known, x["body"]).otherwise(said), template).alias("text"))

    return F.transform(found, turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format all conversations and digest what can be read back from the formatted output.

    Columns: ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline
    per turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    flags, unescaped), ``formatted_chars, well_formed``. Odd input has the
    results that :func:`format_conversations` states.
    """
    done = format_conversations(turns, template)
    lost = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template))
    said = done.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"),
                       F.array_join(lost, "").alias("loss_text"), F.length("formatted").alias("formatted_chars"),
                       "well_formed")
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(script.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("bigint").alias("formatted_chars"), "well_formed")
