"""Format conversations for instruction tuning from a declarative template.

A finite-state machine over roles checks the order of turns; a template says how
each role is written and whether its text bears loss. The output is a list of
segments, each with its loss flag. Control strings inside texts are escaped, so
the written conversation can be read back exactly. Everything is built-in array
and string functions, one row per conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State after each allowed role; a conversation begins in ``start``.
TURN_ORDER = {
    ("start", "system"): "system",
    ("start", "user"): "user",
    ("system", "user"): "user",
    ("user", "assistant"): "assistant",
    ("assistant", "user"): "user",
}


@dataclass(frozen=True)
class Template:
    """Marks around a turn's role and text. All marks begin with ``<|``, which escaping keeps out of texts."""

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(default_factory=lambda: dict(TURN_ORDER))


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<`` … ``|`` that could start a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss), ``formatted`` their concatenation,
    ``in_order`` whether the roles follow the template's order. Turns are sorted
    by turn, then role and text; repeated rows stay. A null role or text counts
    as empty, an unknown role as out of order, and null conv_ids form one
    conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def move(state: Column, t: Column) -> Column:
        steps = F.lit("wrong")
        for (old, role), new in template.order.items():
            steps = F.when((state == old) & (t["role"] == role), new).otherwise(steps)
        return steps

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def write(t: Column) -> Column:
        head = F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.middle))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    chats = chats.select(
        "conv_id",
        (F.aggregate("turns", F.lit("start"), move) != "wrong").alias("in_order"),
        F.flatten(F.transform("turns", write)).alias("segments"),
    )
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Array of (role, text) read from a written conversation."""
    pieces = F.split(formatted, rf"\Q{template.closing}\E")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def parse(piece: Column) -> Column:
        parts = F.split(piece, rf"\Q{template.middle}\E")
        role = F.substr(parts[0], F.lit(len(template.opening) + 1))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, parse)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what the written conversations hold, to compare with the turns they came from."""
    chats = format_chats(turns, template).select(
        "conv_id", "in_order", F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("read"), loss_text(F.col("segments")).alias("loss"),
    )
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "in_order",
    )
