"""Chat formatting: conversations become one training text with a loss mask.

A declarative template names the marks around a turn, the roles that are
trained on and the roles that may follow each other. The marks never occur
inside a formatted text other than as marks: control strings in what people
wrote are escaped, and :func:`read_chats` gives back the exact turns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: State after a role that may not follow; nothing leads out of it.
OUT_OF_ORDER = ">"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening role spoken text closing``; only texts of ``trained`` roles bear loss."""

    opening: str = "<|im_start|>"
    spoken: str = "\n"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: Roles allowed after each role; '' stands for the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Roles that may end a conversation.
    final: tuple[str, ...] = ("assistant",)
    #: Strings that tokenizers read as control tokens.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")


def _code(char: str) -> str:
    return f"&#{ord(char)};"


def escaped(text: Column, control: tuple[str, ...]) -> Column:
    """``text`` in which the first character of every control string is written as ``&#code;``."""
    by_first = defaultdict(list)
    for mark in control:
        by_first[mark[0]].append(re.escape(mark[1:]))
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for first, rests in sorted(by_first.items()):
        text = F.regexp_replace(text, f"{re.escape(first)}(?={'|'.join(rests)})", _code(first))
    return text


def unescaped(text: Column, control: tuple[str, ...]) -> Column:
    for first in sorted({mark[0] for mark in control}):
        text = F.replace(text, F.lit(_code(first)), F.lit(first))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its segments with loss flags, the joined text and the verdict on turn order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken in order of turn (null first), then role and text; repeated rows
    are turns of their own. A null role or text counts as empty. A conversation
    whose roles break the template's order is formatted all the same, with
    ``valid`` false and ``valid_turns`` telling how many turns came before the
    first wrong one. An empty table gives no rows. A conversation is one output
    row and has to fit into one, as its text does.
    """
    role_marks = (*template.control, template.spoken)
    moves = F.array(*[F.lit(f"{a}>{b}") for a, roles in template.follows.items() for b in roles])
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def step(state: Column, role: Column) -> Column:
        allowed = F.array_contains(moves, F.concat(state["role"], F.lit(">"), role))
        return F.struct(
            F.when(allowed, role).otherwise(F.lit(OUT_OF_ORDER)).alias("role"), (state["n"] + F.when(allowed, 1).otherwise(0)).alias("n")
        )

    def segments(t: Column) -> Column:
        mark = lambda *parts: F.struct(F.concat(*parts).alias("text"), F.lit(False).alias("loss"))
        return F.array(
            mark(F.lit(template.opening), escaped(t["role"], role_marks), F.lit(template.spoken)),
            F.struct(escaped(t["text"], template.control).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            mark(F.lit(template.closing)),
        )

    order = F.aggregate(
        F.transform("turns", lambda t: t["role"]), F.struct(F.lit("").alias("role"), F.lit(0).alias("n")), step
    )
    return (
        chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), order.alias("order"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .withColumn("valid", F.coalesce(F.col("order.role").isin(*template.final), F.lit(False)))
        .withColumn("valid_turns", F.col("order.n"))
        .drop("order")
    )


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Adds ``read_turns`` (role, text), parsed from ``formatted``, and ``loss_text``, all text under the loss mask."""
    role_marks = (*template.control, template.spoken)

    def parsed(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.opening) + 1), F.length(piece))
        role = F.substring_index(body, template.spoken, 1)
        text = F.substring(body, F.length(role) + F.lit(len(template.spoken) + 1), F.length(body))
        return F.struct(unescaped(role, role_marks).alias("role"), unescaped(text, template.control).alias("text"))

    pieces = F.split("formatted", re.escape(template.closing), -1)
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template.control))
    return chats.withColumn(
        "read_turns", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parsed)
    ).withColumn("loss_text", F.array_join(trained, ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reports digests of the turns and the trained text as read back."""
    said = F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id",
        F.size("read_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "valid_turns",
    )
