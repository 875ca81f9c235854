"""Conversations as training text: a declarative template, turn order checked by a state machine.

All work is done by SQL functions. A conversation becomes one string, so each one is gathered
into one row, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles a model learns from, and which role may follow which."""

    open: str = "### "
    after_role: str = ": "
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column, *more: str) -> Column:
        """Double each backslash and break control strings up with one after their first character."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in (self.open, self.close.strip(), *more):
            text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _order_state(template: Template) -> Column:
    """The last role once the machine has read all turns, or null if a role came out of turn."""
    moves = [(f"{before}\n{after}", after) for before, roles in template.follows.items() for after in roles]
    table = F.create_map(*(F.lit(x) for move in moves for x in move))
    step = lambda state, turn: F.try_element_at(table, F.concat(state, F.lit("\n"), turn["role"]))
    return F.aggregate("turns", F.lit(""), step)


def format_conversations(
    conversations: DataFrame,
    template: Template | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``segments`` of text with a loss flag, ``formatted`` and ``in_order``.

    Turns are ordered by number, then role and text. Every turn is written, repeated rows and
    those out of order too; ``in_order`` tells whether roles alternate as the template asks.
    Null roles and texts are empty. Rows without a conversation id form one conversation.
    """
    template = template or Template()
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    row = F.struct(F.col(turn).alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    grouped = conversations.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    write = lambda t: F.array(
        segment(F.concat(F.lit(template.open), template.escape(t["role"], template.after_role), F.lit(template.after_role)), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.close), F.lit(False)),
    )
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", write)).alias("segments"),
        F.coalesce(_order_state(template).isin(*template.ends), F.lit(False)).alias("in_order"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The roles and texts that a formatted conversation was made from."""
    template = template or Template()
    parts = F.split(formatted, r"\Q" + template.close + r"\E", -1)

    def read(part: Column) -> Column:
        part = F.substr(part, F.lit(len(template.open) + 1))
        role = F.substring_index(part, template.after_role, 1)
        text = F.substr(part, F.length(role) + len(template.after_role) + 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def conversation_digests(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations and read them back: turn counts, lengths and digests to compare with the source."""
    template = template or Template()
    done = format_conversations(conversations, template).withColumn("read", read_turns(F.col("formatted"), template))
    newline = F.lit("\n")
    turns = F.transform("read", lambda t: F.concat(t["role"], newline, t["text"], newline))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
