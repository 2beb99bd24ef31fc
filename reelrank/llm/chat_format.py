"""Write conversations as training text with a loss mask, and read them back.

A turn stands between the marks of its role.  Its content is a list of typed
parts: text stands as it is, and each image, audio clip or document leaves a
placeholder, recorded with its reference and the number of tokens that a model
puts in its place.

Texts may hold marks of their own.  A backslash after the first character of each
(after those already there) makes it plain text, and reading takes one away, so
every text comes back as it was and no text can end its turn or begin another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Opening and closing marks by role; other roles are named between ``[ROLE]`` and ``[TEXT]``.
ROLE_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED, NAME_END, NAMED_END = "[ROLE]", "[TEXT]", "[/ROLE]"
#: Placeholders by kind of part, and the border between neighbouring texts.
PLACEHOLDERS, BORDER = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}, "[PART]"
#: Tokens of attachments: one for a square of so many pixels, so many a second, so many a page.
PATCH_PIXELS, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 500
#: The role whose content a model learns to write.
LEARNED = "assistant"
#: The type of a content part; fields that its kind doesn't need are null.
PARTS = ("array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>")

_MARKS = [*sum(ROLE_MARKS.values(), ()), NAMED, NAME_END, NAMED_END, *PLACEHOLDERS.values(), BORDER]
_REST = "|".join(re.escape(mark[1:]) for mark in _MARKS)
_INSIDE = rf"\[(?:{'|'.join(mark[1:-1] for mark in [*PLACEHOLDERS.values(), BORDER])})\]"
_TURN = "(?s)" + "|".join(f"{re.escape(first)}.*?{re.escape(last)}" for first, last in [*ROLE_MARKS.values(), (NAMED, NAMED_END)])


def escape(text: Column) -> Column:
    """``text`` without any mark; ``unescape`` turns it back."""
    return F.regexp_replace(text, rf"([\[<]\\*)(?={_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)\\(?={_REST})", "$1")


def _tokens(part: Column) -> Column:
    """Tokens that replace the placeholder; one if its size is unknown."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    counts = {"image": patches, "audio": F.ceil(part["seconds"] * TOKENS_A_SECOND), "document": part["pages"] * TOKENS_A_PAGE}
    size = F.coalesce(*[F.when(part["kind"] == kind, count.cast("long")) for kind, count in counts.items()])
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["kind"].isin(*PLACEHOLDERS), F.lit(False))


def _written(part: Column, i: Column) -> Column:
    """How a part stands in the text."""
    border = F.when((i > 0) & _is_text(F.get("parts", i - 1)), BORDER).otherwise("")
    placeholder = F.coalesce(*[F.when(part["kind"] == kind, mark) for kind, mark in PLACEHOLDERS.items()])
    return F.when(_is_text(part), F.concat(border, escape(F.coalesce(part["text"], F.lit(""))))).otherwise(placeholder)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans, attachments`` of every conversation of ``turns``.

    ``turns`` has the columns ``conv_id, turn, role`` and the content, either in
    ``parts`` (of the type ``PARTS``) or in ``text``; others are ignored.
    ``loss_spans`` are start and length, in bytes of UTF-8, of what the assistant says.
    ``attachments`` list the placeholders in order, with turn, kind, uri and tokens.

    Turns without a number come first; turns of equal number are taken by role
    and content.  Null texts, parts and roles count as empty, and a part of
    unknown kind as text.  Null ids form a conversation.  A conversation must fit into one row.
    """
    if "parts" in turns.columns:
        content = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
        written = F.array_join(F.transform("parts", _written), "")
    else:
        content = F.coalesce("text", F.lit(""))
        written = escape(F.col("parts"))
    known = F.col("role").isin(*ROLE_MARKS)
    first = F.coalesce(*[F.when(F.col("role") == role, marks[0]) for role, marks in ROLE_MARKS.items()],
                       F.concat(F.lit(NAMED), escape(F.col("role")), F.lit(NAME_END)))
    last = F.coalesce(*[F.when(F.col("role") == role, marks[1]) for role, marks in ROLE_MARKS.items()], F.lit(NAMED_END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    attached = F.transform(F.filter("parts", lambda part: ~_is_text(part)), lambda part: F.struct(
        F.col("turn"), part["kind"].alias("kind"), part["uri"].alias("uri"), _tokens(part).alias("tokens")))
    if "parts" not in turns.columns:
        attached = F.array().cast("array<struct<turn: long, kind: string, uri: string, tokens: long>>")
    # Shuffled before the text is written, or the shuffle would carry it twice.
    placed = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("parts"))
              .repartition("conv_id")
              .withColumns({"first": first, "written": written, "last": last, "attached": attached})
              .withColumn("size", F.octet_length("first") + F.octet_length("written") + F.octet_length("last"))
              .withColumns({"place": F.row_number().over(order), "end": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))}))
    learned = F.when(F.col("role") == LEARNED, F.struct(
        (F.col("end") - F.col("size") + F.octet_length("first")).alias("start"), F.octet_length("written").cast("long").alias("length")))
    return (placed.select("conv_id", F.struct("place", F.concat("first", "written", "last").alias("turn"),
                                              learned.alias("span"), "attached").alias("entry"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
            .select("conv_id", F.array_join("entries.turn", "").alias("formatted"),
                    F.array_compact("entries.span").alias("loss_spans"), F.flatten("entries.attached").alias("attachments")))


def _parts(content: Column) -> Column:
    """The parts of a written content: ``kind`` and, of texts, ``text``."""
    # The single bracket in front spares most places the search backwards for a whole mark.
    pieces = F.filter(F.split(content, rf"(?={_INSIDE})|(?<=\])(?<={_INSIDE})"), lambda piece: piece != BORDER)
    kind = lambda piece: F.coalesce(*[F.when(piece == mark, name) for name, mark in PLACEHOLDERS.items()], F.lit("text"))
    return F.transform(pieces, lambda piece: F.struct(
        kind(piece).alias("kind"), F.when(kind(piece) == "text", unescape(piece)).alias("text")))


def _between(turn: Column, first: str, last: str) -> Column:
    return F.substring(turn, len(first) + 1, F.length(turn) - len(first) - len(last))


def _read_turn(turn: Column) -> Column:
    """``role`` and ``parts`` of a written turn."""
    named = F.substring_index(turn, NAME_END, 1)
    role = F.coalesce(*[F.when(turn.startswith(marks[0]), name) for name, marks in ROLE_MARKS.items()],
                      unescape(F.substring(named, len(NAMED) + 1, F.length(named))))
    content = F.coalesce(*[F.when(turn.startswith(marks[0]), _between(turn, *marks)) for marks in ROLE_MARKS.values()],
                         F.substring(turn, F.length(named) + len(NAME_END) + 1,
                                     F.length(turn) - F.length(named) - len(NAME_END) - len(NAMED_END)))
    return F.struct(role.alias("role"), _parts(content).alias("parts"))


def texts_of(parts: Column) -> Column:
    """The texts among parts, joined."""
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The table ``formatted`` with ``turns`` and ``learned``, read from the columns ``formatted`` and ``loss_spans``.

    ``turns`` are role and parts of every turn, ``learned`` the parts in each loss span.
    """
    # Two uses keep the bytes a column of their own; a lambda would otherwise make them anew for each span.
    spans = F.transform("loss_spans", lambda span: _parts(
        F.substring("bytes", (span["start"] + 1).cast("int"), span["length"].cast("int")).cast("string")))
    return (formatted.select("*", F.col("formatted").cast("binary").alias("bytes"))
            .select(*formatted.columns, F.transform(F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(0)), _read_turn).alias("turns"),
                    F.when(F.octet_length("bytes") >= 0, spans).alias("learned")))
