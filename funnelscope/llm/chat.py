"""Formatting conversations for training from a declarative template.

A template names, for each role, the control strings around its text, whether the text
counts towards the loss, and the states in which the role may speak. The roles of a
conversation drive a finite-state machine over these states; the first turn out of order
is reported, and the conversation is formatted all the same. The result is a list of
text segments, each with its loss flag, which joined give the formatted text.

Control strings inside a text are escaped by a backslash after their first character,
one more than stands there already, so a text can't end its own turn and comes back
exactly. Everything here is DataFrame functions.

Defined results: rows are ordered by turn, then role, then text; a NULL text is empty
and a NULL role an empty role name; roles that the template doesn't name are written with
their name and never in order; repeated rows are repeated turns. A conversation becomes
one formatted text, so it has to fit in a row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    """How a role's turns are written and after which roles (or at the start) it may speak."""

    opens: str
    closes: str
    after: tuple[str, ...]
    loss: bool = False


TEMPLATE = {
    "system": Role("[SYS]", "[/SYS]", (START,)),
    "user": Role("[INST]", "[/INST]", (START, "system", "assistant")),
    "assistant": Role("[ANS]", "</s>", ("user",), loss=True),
}
# Turns of any other role: its name, then its text.
OTHER, SAYS, OTHER_END = "[ROLE]", "[SAYS]", "[/ROLE]"


def _controls(template: dict[str, Role]) -> list[str]:
    return [c for r in template.values() for c in (r.opens, r.closes)] + [OTHER, SAYS, OTHER_END]


def _any_of(strings: list[str]) -> str:
    return "(?:" + "|".join(re.escape(s) for s in strings) + ")"


def escaped(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """``text`` without any control string in it; reversed by :func:`unescaped`."""
    firsts, rest = _parts(template)
    return F.regexp_replace(text, rf"({firsts})(\\*)(?={rest})", r"$1\\$2")


def unescaped(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """The text that :func:`escaped` was given."""
    firsts, rest = _parts(template)
    return F.regexp_replace(text, rf"({firsts})\\(\\*)(?={rest})", "$1$2")


def _parts(template: dict[str, Role]) -> tuple[str, str]:
    controls = _controls(template)
    return _any_of(sorted({c[0] for c in controls})), _any_of([c[1:] for c in controls])


def _segments(turn: Column, template: dict[str, Role]) -> Column:
    """The segments of one turn: control string, text, control string."""
    segment = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    text = escaped(turn["text"], template)
    other = F.array(
        segment(F.concat(F.lit(OTHER), escaped(turn["role"], template), F.lit(SAYS)), False),
        segment(text, False), segment(F.lit(OTHER_END), False),
    )
    for name, role in template.items():
        known = F.array(segment(F.lit(role.opens), False), segment(text, role.loss), segment(F.lit(role.closes), False))
        other = F.when(turn["role"] == name, known).otherwise(other)
    return other


def _first_out_of_order(turns: Column, template: dict[str, Role]) -> Column:
    """Position from 0 of the first turn that the state machine rejects, or NULL."""
    moves = F.array(*[F.lit(f"{state}>{name}") for name, role in template.items() for state in role.after])
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("turns"), F.lit(None).cast("int").alias("error"))

    def step(machine: Column, turn: Column) -> Column:
        allowed = F.array_contains(moves, F.concat(machine["state"], F.lit(">"), turn["role"]))
        return F.struct(
            turn["role"].alias("state"), (machine["turns"] + 1).alias("turns"),
            F.coalesce(machine["error"], F.when(~allowed, machine["turns"])).alias("error"),
        )

    return F.aggregate(turns, begin, step, lambda machine: machine["error"])


def format_conversations(rows: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text) into one row per conversation.

    Returns (conv_id, segments, formatted, first_out_of_order).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_out_of_order(F.col("turns"), template).alias("first_out_of_order"),
    )
    return written.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "first_out_of_order")


def read_turns(formatted: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """The turns, as an array of (role, text), that a formatted conversation was made from."""
    opens = [r.opens for r in template.values()] + [OTHER]

    def turn(part: Column) -> Column:
        inside = lambda opens, closes: part.substr(
            F.lit(len(opens) + 1), F.char_length(part) - len(opens) - len(closes)
        )
        own = inside(OTHER, OTHER_END)
        role, text = F.substring_index(own, SAYS, 1), F.substring_index(own, SAYS, -1)
        role = unescaped(role, template)
        for name, known in template.items():
            here = part.startswith(known.opens)
            role = F.when(here, F.lit(name)).otherwise(role)
            text = F.when(here, inside(known.opens, known.closes)).otherwise(text)
        return F.struct(role.alias("role"), unescaped(text, template).alias("text"))

    return F.transform(F.split(formatted, f"(?={_any_of(opens)})"), turn)


def loss_text(segments: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """All text under the loss flag as it was before escaping, in order."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescaped(s["text"], template)), "")
