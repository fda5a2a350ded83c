"""Chat formatting: turns made of typed content parts become marked-up text with a loss mask.

A visitor turns each part into markup: text is escaped, an image, audio clip or document leaves a
placeholder at its place, is recorded as an attachment, and counts as many tokens as the model
will put there.  Control strings inside texts get an invisible character after their first one, so
only the template's own marks are read as marks; reading a turn back takes it out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

# An invisible character, and what follows the first character of the strings that common chat
# templates and tokenizers treat as control tokens.
JOINER = "\u2060"
CONTROL = r"(\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\])"

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    """Put one more joiner into each control string, so that none is left as it stands."""
    return F.regexp_replace(text, rf"([<\[])({JOINER}*){CONTROL}", f"$1$2{JOINER}$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){JOINER}({JOINER}*){CONTROL}", "$1$2$3")


@dataclass(frozen=True)
class PartVisitor:
    """Markup, attachment and expanded tokens of each kind of part.

    An image takes one token for each square of ``patch`` pixels begun, an audio clip
    ``tokens_per_second``, a document ``tokens_per_page``; missing measures count as none.
    """

    patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        return self._shown(escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(0))

    def image(self, part: Column) -> Column:
        return self._shown(F.lit("<|image|>"), part["uri"],
                           F.ceil(part["width"] / F.lit(self.patch)) * F.ceil(part["height"] / F.lit(self.patch)))

    def audio(self, part: Column) -> Column:
        return self._shown(F.lit("<|audio|>"), part["uri"], F.ceil(part["seconds"] * F.lit(self.tokens_per_second)))

    def document(self, part: Column) -> Column:
        return self._shown(F.lit("<|document|>"), part["uri"], part["pages"] * F.lit(self.tokens_per_page))

    def _shown(self, markup: Column, uri: Column, tokens: Column) -> Column:
        return F.struct(markup.alias("markup"), uri.cast("string").alias("uri"),
                        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))

    def visit(self, part: Column) -> Column:
        """A part of any other kind, or none, is read as text."""
        return (F.when(part["kind"] == "image", self.image(part)).when(part["kind"] == "audio", self.audio(part))
                .when(part["kind"] == "document", self.document(part)).otherwise(self.text(part)))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted row for each row of ``turns`` (``conv_id, turn, role, parts``).

    Returns ``conv_id, turn, formatted, loss_start, loss_chars`` (code points of ``formatted`` to learn
    from: the bodies of role ``learn_from``), ``attachments`` (placeholder's number in the turn, kind,
    uri, tokens; in order) and ``attachment_tokens``.  Null roles and parts count as empty.  A
    conversation's text is its rows' ``formatted`` in order of ``turn``; it is never put into one row.
    """
    visitor = visitor or PartVisitor()
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    rows = rows.withColumn("shown", F.transform("parts", visitor.visit))
    files = F.filter(F.arrays_zip("parts", "shown"), lambda x: x["parts"]["kind"].isin("image", "audio", "document"))
    rows = rows.withColumn("files", files).withColumn("body", F.array_join("shown.markup", ""))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    learned = F.col("role") == learn_from
    return rows.select(
        "conv_id", "turn", F.concat(head, "body", F.lit(END)).alias("formatted"),
        F.when(learned, F.length(head)).otherwise(0).cast("long").alias("loss_start"),
        F.when(learned, F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
        F.transform("files", lambda x, i: F.struct(i.alias("placeholder"), x["parts"]["kind"].alias("kind"),
                                                   x["shown"]["uri"].alias("uri"), x["shown"]["tokens"].alias("tokens"))
                    ).alias("attachments"),
        F.aggregate("files", F.lit(0).cast("long"), lambda n, x: n + x["shown"]["tokens"]).alias("attachment_tokens"))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns with plain text (``conv_id, turn, role, text``) as turns with one text part."""
    part = F.struct(F.lit("text").alias("kind"), "text", *[F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")])
    return conversations.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))


def read_role(formatted: Column) -> Column:
    return unescape(F.substring_index(F.substr(formatted, F.lit(len(TURN) + 1)), BODY, 1))


def read_body(formatted: Column) -> Column:
    start = F.length(F.substring_index(formatted, BODY, 1)) + len(BODY)
    return unescape(F.substr(formatted, start + 1, F.length(formatted) - start - len(END)))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted turns into one row for each conversation; holds one batch of turns at a time."""
    names = [c.split()[0] for c in DIGESTS.split(", ")]

    def row():
        return [current[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

    current = None
    for batch in batches:
        done = []
        for conv, role, body, learned, size in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conv,):
                if current:
                    done.append(row())
                current, turns, loss, n_turns, loss_chars, chars = (conv,), hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            turns.update(b"%b\n%b\n" % (role, body))
            loss.update(learned)
            n_turns += 1
            loss_chars += len(learned.decode(errors="replace"))
            chars += size
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], _SCHEMA)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], _SCHEMA)


_SCHEMA = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in DIGESTS.split(", ")])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and sum up each conversation.

    Takes ``conv_id, turn, role, text`` (null role or text: empty); rows with equal ``turn`` go by role
    and text, repeated rows count each, and rows without ``conv_id`` are one conversation.  Turns are
    formatted and sorted in parallel.  A digest needs its conversation's turns one after the other, so
    they pass through one task, a batch at a time.
    """
    formatted = format_turns(text_turns(conversations))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    learned = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    return ordered.select(
        F.col("conv_id").cast("long"), read_role(F.col("formatted")).cast("binary").alias("role"),
        read_body(F.col("formatted")).cast("binary").alias("body"), learned.cast("binary").alias("learned"),
        F.length("formatted").cast("long").alias("size")).mapInArrow(_digest, DIGESTS)
