"""Chat transcripts as training text with a loss mask, by Spark expressions only.

Turns are marked by control strings; the same strings inside a text are broken up by an
escape character, which reading takes out again. Adjacent turns of one role share a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>\n"
ESCAPE = "\x1b"
#: What opens a control string here or in other common chat templates.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """The text without control strings: an escape goes behind the first character of each."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + "1" + control[1:]))
    return text


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(ESCAPE + "1"), F.lit("")), F.lit(ESCAPE + "0"), F.lit(ESCAPE))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, pieces, formatted) of each conversation, from rows of conv_id, turn, role and text.

    ``pieces`` are the parts of ``formatted`` in order, each with ``learn``: whether it counts for
    the loss, which is so for assistant texts alone. Turns are sorted by turn, then role and
    text, nulls first. Null roles and texts are empty; repeated rows are turns of their own. A
    conversation is one value of the result, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = (conversations.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
             .select("conv_id", F.array_sort("turns").alias("turns")))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(F.col("turns.role"), 1, F.size("turns") - 1))

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def opened(turn: Column, role_before: Column) -> Column:
        name = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(ESCAPE + "n"))
        header = F.concat(F.when(role_before.isNull(), "").otherwise(END), F.lit(TURN), name, F.lit("\n"))
        mark = F.when(role_before == turn["role"], NEXT).otherwise(header)
        return F.array(piece(mark, F.lit(False)), piece(escaped(turn["text"]), turn["role"] == "assistant"))

    pieces = F.concat(F.flatten(F.zip_with("turns", before, opened)), F.array(piece(F.lit(END), F.lit(False))))
    return chats.select("conv_id", pieces.alias("pieces")).withColumn("formatted", F.array_join("pieces.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: structs of role and text, merged ones apart again."""

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        name = unescaped(F.replace(role, F.lit(ESCAPE + "n"), F.lit("\n")))
        body = F.replace(F.substr(block, F.length(role) + 2), F.lit(END), F.lit(""))
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(name.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of the turns and of the learnt text, read back from the formatted output."""
    chats = formatted_chats(conversations)
    learnt = F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: p["text"])
    chats = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                         read_turns(F.col("formatted")).alias("turns"), unescaped(F.array_join(learnt, "")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
