r"""Conversations as training examples: one for each assistant turn, with all turns before it.

A turn is written as ``### role: text</turn>`` and a line end.  In an example only the text of
its last reply is trained on.  Control strings inside texts get a backslash more than they
had, and reading removes it, so any text comes back as it was.  A conversation that doesn't
end with a reply gives one more example, without a trained part, so that no turn is lost.

Turns are ordered by number, then role and text.  Null roles and texts count as empty; rows
without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE = r"[A-Za-z0-9.*_%+-]*"
END = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash to every control string in a text.

    A run of backslashes is only read from its start, so long runs take linear time.
    """
    return F.regexp_replace(F.regexp_replace(text, rf"(?<!\\)(\\*+### {ROLE}: )", r"\\$1"), r"<(\\*/turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(F.regexp_replace(text, rf"(?<!\\)\\(\\*+### {ROLE}: )", "$1"), r"<\\(\\*/turn>)", r"<$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: conv_id, turns (how many it holds), text, loss_start, loss_end.

    ``turns`` needs conv_id, turn, role and text.  Places count code points, the end exclusive;
    both are null where nothing is trained on.
    """
    head = F.concat(F.lit("### "), F.url_encode("role"), F.lit(": "))
    parts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    written = parts.select("conv_id", F.struct(
        "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body")).alias("t"))
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("all"))
    last = F.size("all")
    targets = F.filter(F.sequence(F.lit(1), last), lambda i: (
        (F.element_at("all", i.cast("int"))["role"] == TRAINED_ROLE) | (i == last)))
    each = whole.select("conv_id", "all", F.explode(targets).alias("turns"))
    reply = F.element_at("all", F.col("turns"))
    text = F.array_join(F.transform(F.slice("all", F.lit(1), F.col("turns")), lambda t: F.concat(
        t["head"], t["body"], F.lit(END))), "")
    made = each.select("conv_id", "turns", text.alias("text"), reply["role"].alias("role"),
                       F.length(reply["body"]).alias("size"))
    end = F.when(F.col("role") == TRAINED_ROLE, F.length("text") - len(END))
    return made.select("conv_id", "turns", "text", (end - F.col("size")).alias("loss_start"), end.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text: array of role and text."""
    written = F.split(text, END, -1)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, f"^### ({ROLE}): ", 1)).alias("role"),
        unescape(F.regexp_replace(t, f"^### {ROLE}: ", "")).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: its turns, and all text that is trained on."""
    trained = F.col("loss_start").isNotNull()
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.withColumn("loss", F.when(trained, F.struct("turns", loss.alias("text"))))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "turns").alias("text"), F.array_sort(F.collect_list("loss")).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"))
    whole = whole.select("conv_id", read_turns(F.col("text")).alias("turns"),
                         F.array_join("loss.text", "").alias("loss"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
