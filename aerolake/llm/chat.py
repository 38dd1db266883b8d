"""Conversations as training text, with a mask for the assistant's words.

Turns are collected per conversation and sorted; adjacent turns of one role form a block:

    <|role|>first text<|next|>second text<|end|>

The result is kept in pieces, each with a flag that says whether the loss counts it, so
the mask needs no offsets and stays right under any tokenizer.  Control strings inside
roles and texts, those of other common templates included, are broken by a backslash, and
backslashes are doubled; `unescape` undoes both, and `read_turns` gives back every turn.

Everything is a DataFrame expression, linear in the number of turns.

Defined results: a null text is empty and a null role is `unknown`; turns are ordered by
number, then role, then text, null numbers first; repeated turns all stay; turns without a
conversation id form one conversation; other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
NEXT, END = "<|next|>", "<|end|>"
# Beginnings of control strings: this template's, then those of other common ones.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, `formatted`, and `pieces` of (text, loss)."""
    collected = turns.groupBy(id_col).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(turn_col).alias("turn"),
                    F.coalesce(role_col, F.lit("unknown")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    role = lambda i: F.get("turns", i)["role"]
    starts = F.filter(places, lambda i: (i == 0) | (role(i) != role(i - 1)))
    blocks = F.transform(
        "starts",
        lambda start, b: F.struct(
            role(start).alias("role"),
            F.transform(
                F.slice("turns", start + 1, F.coalesce(F.get("starts", b + 1), F.size("turns")) - start),
                lambda t: escape(t["text"]),
            ).alias("texts"),
        ),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    unmasked = F.lit(False)
    pieces = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.array(piece(F.concat(F.lit("<|"), escape(b["role"]), F.lit("|>")), unmasked)),
                F.flatten(
                    F.transform(
                        b["texts"],
                        lambda t, i: F.array(
                            piece(F.when(i > 0, NEXT).otherwise(""), unmasked), piece(t, b["role"] == TRAINED_ROLE)
                        ),
                    )
                ),
                F.array(piece(F.lit(END), unmasked)),
            ),
        )
    )
    return (
        collected.withColumn("starts", starts)
        .withColumn("blocks", blocks)
        .select(id_col, pieces.alias("pieces"))
        .withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.split(F.regexp_replace(b, r"(?s)^<\|.*?\|>", ""), r"<\|next\|>"),
                lambda t: F.struct(
                    unescape(F.regexp_extract(b, r"(?s)^<\|(.*?)\|>", 1)).alias("role"), unescape(t).alias("text")
                ),
            ),
        )
    )


def trained_text(pieces: Column) -> Column:
    """All text that the loss counts, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
