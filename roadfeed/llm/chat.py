"""Formats conversations for training on one reply at a time.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on. Turns are marked with control
strings; the same strings inside a text are escaped and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Puts a backslash into each ``<|``, and one more where some stand already, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text).

    ``formatted`` holds the context and the reply; the ``loss_chars`` characters
    after ``loss_start`` are the reply and all that is trained on. Turns after the last
    reply come as one more example with nothing to train on; ``last`` marks the
    example that holds the whole conversation. Null texts and roles count as
    empty, and turns with the same number are ordered by role and text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), escape(text).alias("text")))).alias("t"))
    marked = ordered.select(
        "conv_id", "t", F.transform("t", lambda t: F.concat(
            F.lit(TURN), escape(t["role"]), F.lit(TEXT), t["text"], F.lit(END))).alias("marked"))
    places = F.filter(F.sequence(F.lit(1), F.size("t")), lambda i: (
        (F.get("t", i - 1)["role"] == ASSISTANT) | (i == F.size("t"))))
    each = marked.select("conv_id", "t", "marked", F.explode(places).alias("upto"))
    turn = F.get("t", F.col("upto") - 1)
    example = each.select(
        "conv_id", "upto", (F.col("upto") == F.size("t")).alias("last"),
        F.array_join(F.slice("marked", F.lit(1), F.col("upto")), "").alias("formatted"),
        F.when(turn["role"] == ASSISTANT, F.length(turn["text"])).otherwise(0).alias("loss_chars"))
    return example.withColumn("loss_start", F.length("formatted") - len(END) - F.col("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.split(part, r"<\|(text|end)\|>")[0]).alias("role"),
        unescape(F.split(part, r"<\|(text|end)\|>")[1]).alias("text")))


def chat_report(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples: turns, trained text, and size.

    ``turns_sha256`` covers role, line feed, text, line feed for every turn;
    ``loss_sha256`` all trained replies in order; ``formatted_chars`` adds up
    the characters of all examples.
    """
    read = reply_examples(turns).select(
        "conv_id", F.when(F.col("last"), F.col("formatted")).alias("whole"),
        F.struct("upto", unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)")).alias("text")).alias(
            "reply"), F.length("formatted").cast("long").alias("chars"))
    grouped = read.groupBy("conv_id").agg(
        F.collect_list("whole")[0].alias("whole"), F.sort_array(F.collect_list("reply")).alias("replies"),
        F.sum("chars").alias("formatted_chars"))
    told = grouped.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                          F.array_join("replies.text", "").alias("loss"))
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turn_text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
