r"""Formats conversations of typed content parts for training, reversibly.

A turn is ``<|turn|>role<|text|>content<|end|>``. Its content parts are visited in order:
text is written out, an image, audio clip or document becomes a placeholder, and its
reference is recorded with the number of tokens that it expands to.

Strings that a tokenizer could take for control tokens are broken up inside roles and
texts by a backslash after their first character, and backslashes are doubled, so that
:func:`turns_of` restores every text exactly. Neighbouring text parts are joined first, as a
control string could lie across them.

The result keeps the segments of each conversation with a flag: the loss covers what an
assistant says, and neither markers nor placeholders. Turns are in order of ``turn``, ties
in order of role and content; a null text or role reads as empty, a part of unknown kind
as text, and a turn without parts has no content. Repeated rows are repeated turns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: How these strings begin is enough: no text keeps them in one piece.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
#: Tokens for each unit of a part: an image counts patches, audio seconds, a document pages.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 1500.0}
PART = "struct<kind:string,text:string,ref:string,units:double>"


def escaped(text: Column) -> Column:
    inner = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), inner, r"\\")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def in_one_piece(parts: Column) -> Column:
    """Parts with neighbouring texts joined, so that escaping sees strings that span two of them."""

    def add(sofar: Column, part: Column) -> Column:
        text = part.withField("text", F.coalesce(part.text, F.lit("")))
        last = F.get(sofar, F.size(sofar) - 1)
        joined = text.withField("text", F.concat(last.text, text.text))
        return (
            F.when(F.coalesce(part.kind.isin(list(TOKENS_PER_UNIT)), F.lit(False)), F.concat(sofar, F.array(part)))
            .when((F.size(sofar) > 0) & ~F.coalesce(last.kind.isin(list(TOKENS_PER_UNIT)), F.lit(False)), F.concat(F.slice(sofar, F.lit(1), F.greatest(F.size(sofar) - 1, F.lit(0))), F.array(joined)))
            .otherwise(F.concat(sofar, F.array(text)))
        )

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(f"array<{PART}>"), add))


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, parts) rows, ``parts`` being an array of PART.

    ``segments`` (text, loss) add up to ``formatted``; ``attachments`` (kind, ref, tokens) are in
    the order of their placeholders.
    """
    kinds = list(TOKENS_PER_UNIT)
    rates = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def visit(part: Column) -> Column:
        placeholder = segment(F.concat(F.lit("<|"), part.kind, F.lit("|>")), F.lit(False))
        said = segment(escaped(part.text), F.coalesce(F.col("role") == "assistant", F.lit(False)))
        return F.when(part.kind.isin(kinds), placeholder).otherwise(said)

    def attachment(part: Column) -> Column:
        tokens = F.ceil(F.coalesce(part.units, F.lit(0.0)) * rates[part.kind]).cast("long")
        return F.struct(part.kind.alias("kind"), part.ref.alias("ref"), tokens.alias("tokens"))

    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    opening = F.array(segment(F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY)), F.lit(False)))
    closing = F.array(segment(F.lit(END), F.lit(False)))
    written = turns.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.concat(opening, F.transform(in_one_piece(parts), visit), closing).alias("segments"),
            F.transform(F.filter(parts, lambda p: F.coalesce(p.kind.isin(kinds), F.lit(False))), attachment).alias("attachments"),
        ).alias("said"),
    )
    together = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    flat = together.select("conv_id", F.flatten("said.segments").alias("segments"), F.flatten("said.attachments").alias("attachments"))
    return flat.select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a.tokens).alias("attachment_tokens"),
    )


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before; placeholders stay."""
    pieces = F.split(formatted, re.escape(TURN))

    def read(piece: Column) -> Column:
        sides = F.split(piece, re.escape(BODY), 2)
        text = F.left(sides[1], F.char_length(sides[1]) - len(END))
        return F.struct(restored(sides[0]).alias("role"), restored(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), read)


def loss_text(segments: Column) -> Column:
    """All text under the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: restored(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of (conv_id, turn, role, text) conversations, read back from their formatted form."""
    formatted = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
