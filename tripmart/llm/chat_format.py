"""Chat training examples by prefix-target expansion, with built-in SQL functions only.

Every assistant turn becomes an example of its own: all turns before it are context, and the
loss covers that reply's text alone. Turns are marked as

    <|im_start|>role<|im_sep|>text<|im_end|>

and every `<|` inside a role or text gets a backslash between its two characters (one more,
where there are some already), so no text can pass for a marker and the original can be read
back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, target (the turn's position, from 1), text, and
    loss_start and loss_end, the code points of text that are trained on.

    Turns are ordered by turn; ties by role, then text, and repeated rows are repeated turns.
    A null role or text is an empty one; rows with a null conv_id form one conversation.
    Turns after the last reply, or a conversation without any, give an example with an empty
    loss span, so that every turn is in some example. Other columns are ignored.

    An example repeats its whole context, so the output grows with the square of a
    conversation's number of turns; each example is a row, and no row holds more than one.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t.role), F.lit(SEPARATOR)))
    bodies = F.transform("turns", lambda t: escape(t.text))
    ends_example = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.get("turns", i - 1).role == "assistant") | (i == F.size("turns")),
    )
    marked = grouped.select("conv_id", "turns", heads.alias("heads"), bodies.alias("bodies")).select(
        "conv_id", "heads", "bodies", "turns.role",
        F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END))).alias("marked"),
        F.explode(ends_example).alias("target"),
    )
    prompt = F.concat(F.array_join(F.slice("marked", F.lit(1), F.col("target") - 1), ""), F.get("heads", F.col("target") - 1))
    reply = F.get("bodies", F.col("target") - 1)
    return marked.select(
        "conv_id", "target", prompt.alias("prompt"), reply.alias("reply"),
        (F.get("role", F.col("target") - 1) == "assistant").alias("trained"),
    ).select(
        "conv_id", "target", F.concat("prompt", "reply", F.lit(END)).alias("text"),
        F.when(F.col("trained"), F.length("prompt")).otherwise(0).alias("loss_start"),
        F.when(F.col("trained"), F.length("prompt") + F.length("reply")).otherwise(0).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    parts = F.split(text, r"<\|im_end\|>")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(t, SEPARATOR, -1)).alias("text"),
    ))


def read_loss_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """What an example trains on, as it was before formatting."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: n_turns and turns_sha256 (of role, newline,
    text, newline for each turn) read from the longest example, loss_chars and loss_sha256 of
    all trained text in order, and formatted_chars over all examples."""
    loss = read_loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("longest"),
        F.sort_array(F.collect_list(F.struct("target", loss.alias("loss")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", read_turns(F.col("longest")).alias("turns"),
             F.array_join("replies.loss", "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
