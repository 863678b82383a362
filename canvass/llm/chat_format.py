"""Format conversations for training a chat model.

A template declares the control strings around each turn and which roles are
learned from. A finite-state machine over the roles says whether the turns of
a conversation come in a valid order. The result is a list of text segments,
each with a flag that says whether its text counts in the loss.

Control strings that occur inside a text are escaped, so that a reader of the
formatted text always finds the original turns. Everything is written with
Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Every turn reads ``open role middle text close``.

    ``order`` is the state machine: the roles that may follow a role, with
    None for the start. A conversation must end with one of ``last``.
    """

    open: str = "<s>"
    middle: str = "[INST]"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("[/INST]",)
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    order: dict[str | None, tuple[str, ...]] = field(default_factory=lambda: {
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def _inside_controls(self, also_before: str) -> str:
        """Pattern for the place after the first character of a control string."""
        controls = (self.open, self.middle, self.close, *self.reserved)
        return "|".join(rf"(?<={re.escape(c[0])}){also_before}(?=\\*{re.escape(c[1:])})"
                        for c in controls)

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string.

        Strings that look escaped already get one more, so that
        ``unescape`` gives back every text exactly.
        """
        return F.regexp_replace(text, self._inside_controls(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_controls(r"\\"), "")


CHAT = ChatTemplate()


def valid_order(roles: Column, template: ChatTemplate = CHAT) -> Column:
    """Run the template's state machine over an array of roles."""
    def follows(state: Column, role: Column) -> Column:
        step = F.when(state.isNull(), role.isin(*template.order[None]))
        for before, after in template.order.items():
            if before is not None:
                step = step.when(state == before, role.isin(*after))
        return F.coalesce(step.otherwise(False), F.lit(False))

    start = F.struct(F.lit(None).cast("string").alias("role"), F.lit(True).alias("ok"))
    end = F.aggregate(roles, start, lambda s, role: F.struct(
        role.alias("role"), (s["ok"] & follows(s["role"], role)).alias("ok")))
    return F.coalesce(end["ok"] & end["role"].isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format turns ``(conv_id, turn, role, text)``, one row per conversation.

    Returns ``conv_id``, ``segments`` (array of ``text, loss``; joined they
    are the formatted conversation) and ``valid``. Turns are ordered by turn,
    then role and text, nulls first; repeated rows all stay. A null text or
    role is empty. Conversations in an invalid order are formatted as well.
    A conversation is one training example, so its turns meet in one row.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"))))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.open), template.escape(turn["role"]), F.lit(template.middle))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)))

    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    valid_order(F.col("turns.role"), template).alias("valid")))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns ``(role, text)`` in a formatted conversation."""
    def turn(part: Column) -> Column:
        cut = F.locate(template.middle, part)
        text = F.substring(part, cut + len(template.middle), F.length(part))
        return F.struct(
            template.unescape(F.substring(part, F.lit(1), cut - 1)).alias("role"),
            template.unescape(F.substring(
                text, F.lit(1), F.length(text) - len(template.close))).alias("text"))

    parts = F.split(formatted, re.escape(template.open))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations, read them back, and digest what was read.

    ``turns_sha256`` covers role and text of each turn, each followed by a
    line feed; ``loss_sha256`` the unescaped text under the loss flags.
    Comparing the digests with those of the input shows that formatting lost
    nothing. ``valid`` says whether the roles come in a valid order.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: template.unescape(s["text"])), "").alias("learned"))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
