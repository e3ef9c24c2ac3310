"""Conversations as training text.

Turns hold typed parts.  A visitor flattens them: text is written out, and an
image, audio clip or document leaves a placeholder, its reference and the
number of tokens that a model will expand it to.  Marks around turns use
``<`` and ``>``; both, and the escape sign itself, are escaped inside texts,
so no text can imitate a mark and every text can be read back exactly.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,units:long>>"

#: Tokens that one unit of an attachment expands to: an image tile, a second
#: of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 700}

TURN_END = "</turn>"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = _replace(text, plain, escaped)
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = _replace(text, escaped, plain)
    return text


def text_parts(text: str) -> Column:
    """The parts of a turn that has a text column only."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"),
                            F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("long").alias("units"))).cast(PARTS)


def _visit(part: Column, tokens_per_unit: dict[str, int]) -> Column:
    """What a part leaves in the text: itself, or a placeholder of its type."""
    written = F.when(F.coalesce(part["type"], F.lit("text")) == "text",
                     escape(F.coalesce(part["text"], F.lit(""))))
    for kind in tokens_per_unit:
        written = written.when(part["type"] == kind, F.lit(f"<{kind}>"))
    return written.otherwise(F.lit("<file>"))


def _attachment(part: Column, tokens_per_unit: dict[str, int]) -> Column:
    each = F.lit(0)
    for kind, tokens in tokens_per_unit.items():
        each = F.when(part["type"] == kind, F.lit(tokens)).otherwise(each)
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"),
                    (each * F.coalesce(part["units"], F.lit(1))).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, tokens_per_unit: dict[str, int] | None = None) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role``
    and ``parts``.

    ``formatted`` holds all turns in order.  ``loss`` lists the spans (start
    from 1, length, in characters) of what the assistant says, without marks.
    ``attachments`` lists type, reference and tokens of each placeholder in
    order.  Turns without a number come first; equal numbers are ordered by
    role and parts, and repeated rows are kept.  A null role or text is
    empty, a part without a type is text.  Rows without a conv_id form one
    conversation.
    """
    tokens_per_unit = tokens_per_unit or TOKENS_PER_UNIT
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    written = (turns.select("conv_id", "turn", "role", parts.alias("parts"))
               .withColumn("mark", F.concat(F.lit("<turn "), escape(role), F.lit(">")))
               .withColumn("body", F.array_join(
                   F.transform("parts", lambda p: _visit(p, tokens_per_unit)), ""))
               .withColumn("whole", F.concat("mark", "body", F.lit(TURN_END)))
               .withColumn("no", F.row_number().over(order))
               .withColumn("at", F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)))
               .select("conv_id", F.struct(
                   "no", "whole",
                   F.when(role == "assistant", F.struct(
                       (F.col("at") + F.length("mark") + 1).cast("int").alias("start"),
                       F.length("body").alias("length"))).alias("loss"),
                   F.transform(F.filter("parts", lambda p: p["type"] != "text"),
                               lambda p: _attachment(p, tokens_per_unit)).alias("attachments"),
               ).alias("turn")))
    every = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return every.select(
        "conv_id",
        F.array_join("turns.whole", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"),
        F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of ``role`` and
    ``text`` (without attachments)."""
    marked = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(marked, 1, F.size(marked) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(7)), ">", 1)).alias("role"),
            read_text(F.substr(t, F.locate(">", t) + 1)).alias("text")))


def read_text(body: Column) -> Column:
    """The text of a turn's body or of a loss span."""
    return unescape(F.regexp_replace(body, "<[a-z]+>", ""))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(
        loss, lambda s: read_text(F.substr(formatted, s["start"], s["length"]))), "")
