"""Conversations as training text with a loss mask, and back.

A conversation becomes

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi<|im_sep|>How are you?<|im_end|>

Adjacent turns of one role share a block, each behind its own separator, so the turns can be read
back one by one.  Control strings inside roles and texts are escaped with a backslash behind their
first character (``</s>`` becomes ``<\\/s>``, which becomes ``<\\\\/s>``), so no text can end its turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that may not appear in a text as they are: this template's marks and those of others.
CONTROL = [START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]

# An opening bracket, backslashes and the rest of a control string.  No rest holds a bracket that
# opens, so matches never overlap, and one backslash more or less is undone exactly.
_REST = "(" + "|".join(re.escape(x[1:]) for x in CONTROL) + ")"
_SEGMENTS = "array<struct<text string, learn boolean>>"


def escape(text: Column | str) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column | str) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _blocks(turns: Column) -> Column:
    """Runs of adjacent turns with one role: array of (role, texts)."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]),
    )
    ends = F.concat(F.slice(starts, 2, F.size(turns)), F.array(F.size(turns)))
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        turns[start]["role"].alias("role"),
        F.transform(F.slice(turns, start + 1, end - start), lambda turn: turn["text"]).alias("texts"),
    ))


def _segment(text: Column, learn: Column | bool) -> Column:
    return F.struct(text.alias("text"), (learn if isinstance(learn, Column) else F.lit(learn)).alias("learn"))


def _segments(block: Column, learnt_role: str) -> Column:
    """A block's marks, which are never learnt, and its texts."""
    texts = F.flatten(F.transform(block["texts"], lambda text: F.array(
        _segment(F.lit(SEPARATOR), False), _segment(text, block["role"] == learnt_role)
    )))
    head = _segment(F.concat(F.lit(START), block["role"]), False)
    return F.concat(F.array(head), texts, F.array(_segment(F.lit(END), False)))


def format_conversations(conversations: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """Each conversation as text segments: conv_id and segments, an array of (text, learn).

    The training text is all segments joined (see ``training_text``); the loss covers those with
    ``learn``, which are the texts of ``learnt_role``.  ``conversations`` has the columns conv_id,
    turn, role and text; others are ignored.  Turns are ordered by turn (null first), then role and
    text; repeated rows are repeated turns.  Null roles and texts count as empty.  Rows without a
    conv_id belong to no conversation and are left out.  A conversation must fit in one row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = (
        conversations.where("conv_id IS NOT NULL").groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    escaped = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    merged = sorted_turns.select("conv_id", escaped.alias("turns")).select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    segments = F.flatten(F.transform("blocks", lambda block: _segments(block, learnt_role)))
    return merged.select("conv_id", segments.cast(_SEGMENTS).alias("segments"))


def training_text(segments: Column | str) -> Column:
    """All segments joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column | str) -> Column:
    """What the loss covers, as it was before formatting."""
    learnt = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "")


def read_turns(text: Column | str) -> Column:
    """The turns that a training text holds: array of (role, text)."""
    blocks = F.filter(F.split(text, re.escape(END)), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), re.escape(SEPARATOR))
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
            unescape(parts[0]).alias("role"), unescape(part).alias("text")
        ))

    return F.flatten(F.transform(blocks, turns))


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them, with checksums in place of texts."""
    texts = formatted.select(
        "conv_id", training_text("segments").alias("formatted"), learnt_text("segments").alias("learnt")
    )
    turns = texts.select("conv_id", read_turns("formatted").alias("turns"), "formatted", "learnt")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
