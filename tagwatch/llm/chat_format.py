"""Formatting conversations as training text by a declared template.

A finite-state machine over the roles checks the order of turns.  Each turn is
written as segments of text, and each segment says whether the model is trained
on it.  The template's control strings are escaped inside roles and texts, so
the turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``<|turn|>ROLE`` and a line feed, the text, ``<|end|>`` and a line feed.

    ``learned`` names the roles whose texts are trained on.  ``moves`` maps
    each state to the roles allowed next and the states they lead to;
    conversations begin in ``start`` and may stop in the states of ``final``.
    """

    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


TURN, END, LINE = "<|turn|>", "<|end|>", "<|line|>"
CONTROL = r"<(\\*)\|(turn|end|line)\|>"
ESCAPED = r"<\\(\\*)\|(turn|end|line)\|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped or not."""
    return F.regexp_replace(text, CONTROL, r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|$2|>")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments (array of text, learn), valid.

    ``turns`` has conv_id, turn, role, text.  Turns are ordered by turn, then
    role and text; repeated rows are turns of their own.  A null role or text is
    empty.  ``valid`` says whether the roles follow the template's order;
    conversations that do not are formatted all the same.  Rows without a
    conv_id form one conversation.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return talks.select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"), _in_order(F.col("turns.role"), template).alias("valid"))


def _segments(turn: Column, template: Template) -> Column:
    head = F.concat(F.lit(TURN), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    parts = ((head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(END + "\n"), F.lit(False)))
    return F.array(*(F.struct(text.alias("text"), learn.alias("learn")) for text, learn in parts))


def _in_order(roles: Column, template: Template) -> Column:
    """Whether the machine accepts the roles; a move that is not declared has no next state."""
    moves = [F.lit(x) for state, nexts in template.moves.items() for role, to in nexts.items() for x in (f"{state} {role}", to)]
    end = F.aggregate(roles, F.lit(template.start), lambda state, role: F.try_element_at(F.create_map(*moves), F.concat_ws(" ", F.coalesce(state, F.lit("")), role)))
    return F.coalesce(end.isin(*template.final), F.lit(False))


def formatted_text(segments: str = "segments") -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """What the model is trained on, as it stood in the conversation."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: str) -> Column:
    """The turns (array of role, text) of a formatted conversation."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>")))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - F.lit(len(END) + 2))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def summarize(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, for comparing datasets without their texts.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line feed, text and
    line feed of each turn as read back), loss_chars and loss_sha256 (of all
    text that is trained on), formatted_chars, valid.
    """
    whole = formatted.select("conv_id", "valid", formatted_text().alias("formatted"), learned_text().alias("learned"))
    read = whole.select("*", read_turns("formatted").alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
