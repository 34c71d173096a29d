"""Conversations as training text, with typed content and a mask of what to learn.

A turn is written as ``<turn role="...">content</turn>`` and a line feed.  Its
content is a list of parts.  Each kind of part has its own rule, applied to all
parts in order: text is written as it is, and an image, a recording or a document
becomes a placeholder, with its reference and the number of tokens that it will
take kept beside the text.  ``&``, ``<`` and ``"`` inside roles and texts are
escaped as in XML, so nothing that anyone writes can end a turn or open one, and
the turns can be read back exactly.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"
#: Pixels a side that an image token covers, tokens of a second of sound and of a page.
PATCH, SOUND, PAGE = 28, 25, 1024
#: Fields of a part; content may lack those of the kinds that it doesn't have.
FIELDS = {"kind": "string", "text": "string", "reference": "string", "width": "int", "height": "int",
          "seconds": "double", "pages": "int"}
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;")]
_OPEN, _NAMED, _CLOSE = '<turn role="', '">', "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def text_content(text: Column) -> Column:
    """Content that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


def _written(part: Column) -> Column:
    return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), part["kind"], F.lit(">")))


def _attachment(part: Column) -> Column:
    """What a placeholder stands for, and the tokens that take its place, one at least."""
    tokens = (F.when(part["kind"] == "image", F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH))
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * SOUND)).otherwise(part["pages"] * PAGE))
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                    F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``loss_spans`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content``, an array of parts of
    kind ``text`` (``text``), ``image`` (``width``, ``height``), ``audio`` (``seconds``) or
    ``document`` (``pages``); all but texts have a ``reference``.  Null parts and those of
    other kinds are left out.  Turns go by ``turn`` (null first), then by role and
    text; repeated rows are repeated turns.  ``loss_spans`` has the first character
    (from 1) and the length of whatever the assistant says.  ``attachments`` has the
    kind, reference and token count of each placeholder in the text, in order.  A
    null role or text is an empty one; rows without conv_id form one conversation.
    """
    has = messages.schema["content"].dataType.elementType.fieldNames()

    def full(part: Column) -> Column:
        return F.struct(*((part[name] if name in has else F.lit(None)).cast(kind).alias(name) for name, kind in FIELDS.items()))

    parts = F.filter(F.transform("content", full), lambda p: p["kind"].isin("text", "image", "audio", "document"))
    turns = messages.select("conv_id", "turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), parts.alias("parts"))
    written = F.coalesce(F.array_join(F.transform("parts", _written), ""), F.lit(""))
    attached = F.coalesce(F.transform(F.filter("parts", lambda p: p["kind"] != "text"), _attachment), F.array())
    turn = F.struct("turn", "role", written.alias("text"), attached.alias("attachments"))
    talks = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    around = len(_OPEN) + len(_NAMED)
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def located(done: Column, turn: Column) -> Column:
        begin = done["next"] + around + F.char_length(turn["role"])
        length = F.char_length(turn["text"])
        own = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(_CLOSE)).alias("next"),
                        F.when(turn["role"] == LEARNED, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    lines = F.transform("turns", lambda t: F.concat(F.lit(_OPEN), t["role"], F.lit(_NAMED), t["text"], F.lit(_CLOSE)))
    return talks.select("conv_id", F.array_join(lines, "").alias("formatted"),
                        F.aggregate("turns", start, located, lambda done: done["spans"]).alias("loss_spans"),
                        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    lines = F.filter(F.split(formatted, _CLOSE), lambda line: line != "")

    def read(line: Column) -> Column:
        end = F.instr(line, _NAMED)
        role = F.substring(line, F.lit(len(_OPEN) + 1), end - len(_OPEN) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(line, end + len(_NAMED), F.char_length(line))).alias("text"))

    return F.transform(lines, read)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")
