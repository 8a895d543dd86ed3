"""Chat formatting: conversations as training text with a loss mask, by DataFrame expressions only.

A conversation becomes a run of messages::

    <|im_start|>role<|im_sep|>text<|im_end|>

Adjacent turns of one role share a message, with ``<|im_sep|>`` between their
texts, so every turn can be read back.  Control strings inside a text are
broken up by a backslash after their first character, and backslashes are
doubled; removing one backslash before each character restores the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates or tokenizers treat as control marks.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """``text`` without any control string; ``restored`` undoes it."""
    marks = "|".join(map(re.escape, CONTROL))
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?={marks})(.)", r"$1\\")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def merged(turns: Column) -> Column:
    """Messages (role and texts) of sorted turns, adjacent turns of one role in one message."""
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        more = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        before = F.slice(messages, 1, F.size(messages) - 1)
        return F.when(last["role"] == turn["role"], F.concat(before, F.array(more))).otherwise(F.concat(messages, F.array(new)))

    return F.aggregate(turns, empty, add)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists where training counts the loss, as (start, length) in
    characters from 0: the text of each assistant turn.

    Turns sort by ``turn``, null last, ties by role and text; repeated rows stay.
    A null text or role counts as empty, rows without ``conv_id`` form one
    conversation, other columns are ignored.  A conversation is one value in
    the end, so its turns do meet in one task.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = rows.groupBy("conv_id").agg(merged(F.array_sort(F.collect_list(turn))).alias("messages"))
    talks = talks.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("pieces"))
    return talks.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), loss_spans(F.col("pieces")).alias("loss_spans"))


def pieces(message: Column) -> Column:
    """What a message adds to the output, in order; ``loss`` marks the texts that count for the loss."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    never = F.lit(False)
    texts = F.transform(
        message["texts"],
        lambda text: F.array(piece(F.lit(SEPARATOR), never), piece(escaped(text), message["role"] == "assistant")),
    )
    head = piece(F.concat(F.lit(START), escaped(message["role"])), never)
    return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), never)))


def loss_spans(parts: Column) -> Column:
    """(start, length) of the pieces that count for the loss, by the lengths of all pieces before them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        size = F.char_length(part["text"])
        span = F.array(F.struct(so_far["at"].alias("start"), size.alias("length")))
        spans = F.when(part["loss"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((so_far["at"] + size).alias("at"), spans.alias("spans"))

    return F.aggregate(parts, start, add, lambda total: total["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation, one for each that went in."""

    def texts(message: Column) -> Column:
        parts = F.split(F.replace(message, F.lit(END), F.lit("")), re.escape(SEPARATOR))
        role = restored(parts[0])
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda text: F.struct(role.alias("role"), restored(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, re.escape(START)), lambda message: message != ""), texts))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, joined without anything between."""
    return F.array_join(F.transform(spans, lambda span: restored(F.substring(formatted, span["start"] + 1, span["length"]))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back, to check a formatted corpus against its source.

    Per conversation: number of turns, SHA-256 over role and text of each turn
    (a line feed after each), length and SHA-256 of the text that counts for
    the loss, and the length of the formatted text, in characters.
    """
    talks = format_conversations(rows)
    talks = talks.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
