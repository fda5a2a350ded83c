"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut one sequence of bytes.  Where tokens of both end at the same byte, the text falls
into groups; within a group, every two tokens with a byte in common are linked.  Counted over a corpus,
links tell which token of one vocabulary stands for which of the other.

The ends are found by a galloping search: each end of the shorter list looks for its place in the longer
one by doubling steps from a near guess, then by halving.  Equal ends are the cuts between groups, and
the difference between the places of two neighbouring ends is the range of tokens that overlap.

Documents are encoded once and stored as ids.  Links are counted by pair of ids; pairs with a fixed share
of all links are few, whatever the corpus, and are looked up in each task.  The others are joined.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import arrow_batch_rows, list_array, portions, stored
from ledgerflow.sources.tables import read_table

# How byte-level vocabularies split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pairs that hold at least this share of all links are looked up in memory: so many at most.
LOOKED_UP = 1 << 18

ENCODED = "row long, doc_id long, a array<int>, b array<int>"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE vocabulary from a tokenizer's JSON file; special tokens are left out."""

    def __init__(self, data: bytes):
        found = json.loads(data)
        vocabulary, special = found["model"]["vocab"], {t["content"] for t in found["added_tokens"] if t["special"]}
        merges = [m if isinstance(m, str) else " ".join(m) for m in found["model"]["merges"]]
        if found["pre_tokenizer"]["type"] != "ByteLevel" or found["normalizer"] or \
                [vocabulary[m.replace(" ", "")] for m in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("only byte-level vocabularies numbered in the order of their merges are supported")
        byte = _byte_characters()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encoder = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text behind a space, as 32-bit numbers; none for an empty text."""
        return [self.encoder.encode_to_numpy(" " + t, disallowed_special=()).tobytes() if t else b"" for t in texts]


class PieceTokens:
    """A SentencePiece vocabulary, which puts the space in front of a text by itself."""

    def __init__(self, data: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers; none for an empty text."""
        return [array("i", ids).tobytes() for ids in self.encoder.encode(texts, num_threads=1)]


@cache
def tokens(data: bytes) -> ByteLevelTokens | PieceTokens:
    """The vocabulary in a file's content: JSON or a SentencePiece model."""
    return ByteLevelTokens(data) if data[:1] == b"{" else PieceTokens(data)


@cache
def sizes(data: bytes) -> np.ndarray:
    """Bytes of each token."""
    return token_spelling(data).lengths


class Spelling:
    """Bytes for each of many ids, written out for whole arrays of ids at once."""

    def __init__(self, entries: list[bytes]):
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def write(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shifts = self.starts[ids] - np.cumsum(lengths) + lengths
        return self.bytes[np.arange(lengths.sum()) + np.repeat(shifts, lengths)].tobytes()


@cache
def token_spelling(data: bytes) -> Spelling:
    return Spelling(tokens(data).bytes)


def encode_in_both(texts: list[bytes], data_a: bytes, data_b: bytes) -> list[list[bytes]]:
    """Each text's ids in both vocabularies; none where one of them does not keep the text's bytes."""
    readable = [t.decode(errors="replace") for t in texts]
    both = [tokens(d).encode(readable) for d in (data_a, data_b)]

    def spelled(data: bytes, ids: bytes) -> bytes:
        return token_spelling(data).write(np.frombuffer(ids, np.int32))

    # A byte-level vocabulary changes nothing but unreadable bytes, which the other one then shows as well.
    checked = [(d, ids) for d, ids in zip((data_a, data_b), both) if not isinstance(tokens(d), ByteLevelTokens)] or [(data_a, both[0])]
    whole = b"".join([b" " + t for t in texts if t])
    if all(spelled(d, b"".join(ids)) == whole for d, ids in checked):
        return both
    same = [all(spelled(d, i) == b" " + t for d, i in zip((data_a, data_b), ids)) for t, *ids in zip(texts, *both)]
    return [[i if kept else b"" for i, kept in zip(ids, same)] for ids in both]


def first_at_least(ends: np.ndarray, wanted: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each wanted value the place of the first end that is not below it, sought from ``guess`` in
    doubling steps and then by halving.  Ends ascend, and the last is not below any wanted value."""
    low, high, step = guess.copy(), guess.copy(), 1
    left = np.flatnonzero(ends[high] < wanted)
    while len(left):
        low[left] = high[left]
        high[left] = np.minimum(high[left] + step, len(ends) - 1)
        left, step = left[ends[high[left]] < wanted[left]], 2 * step
    left, step = np.flatnonzero(ends[low] >= wanted), 1
    while len(left):
        high[left] = low[left]
        low[left] = np.maximum(low[left] - step, -1)
        left, step = left[low[left] >= 0], 2 * step
        left = left[ends[low[left]] >= wanted[left]]
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = ends[middle] < wanted[left]
        low[left], high[left] = np.where(below, middle, low[left]), np.where(below, high[left], middle)
        left = left[high[left] - low[left] > 1]
    return high


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of both tokens of every link, then those of both tokens at every common end.

    The texts lie one behind the other; ``n_a`` and ``n_b`` are the tokens of each.  A text has the same
    bytes on both sides.
    """
    if len(ends_a) > len(ends_b):
        b, a, cut_b, cut_a = overlaps(ends_b, ends_a, n_b, n_a)
        return a, b, cut_a, cut_b
    if not len(ends_a):
        return (np.zeros(0, np.int64),) * 4
    text = np.repeat(np.arange(len(n_a)), n_a)
    rank = np.arange(len(ends_a)) - (np.cumsum(n_a) - n_a)[text]
    at = first_at_least(ends_b, ends_a, (np.cumsum(n_b) - n_b)[text] + rank * n_b[text] // n_a[text])
    common = ends_b[at] == ends_a
    first = np.concatenate([[0], (at + common)[:-1]])
    links = at - first + 1
    a = np.repeat(np.arange(len(ends_a)), links)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(links) + links, links)
    return a, b, np.flatnonzero(common), at[common]


class Aligned:
    """Tokens, links and groups of a batch of encoded documents."""

    def __init__(self, batch: pa.RecordBatch, data_a: bytes, data_b: bytes):
        self.n_a, self.n_b = (pc.list_value_length(batch[c]).to_numpy(zero_copy_only=False).astype(np.int64) for c in "ab")
        self.a, self.b = (batch[c].flatten().to_numpy() for c in "ab")
        ends_a, ends_b = np.cumsum(sizes(data_a)[self.a]), np.cumsum(sizes(data_b)[self.b])
        self.link_a, self.link_b, self.cut_a, self.cut_b = overlaps(ends_a, ends_b, self.n_a, self.n_b)

    def pairs(self) -> np.ndarray:
        """Each link's ids as one number."""
        return self.a[self.link_a].astype(np.int64) << 32 | self.b[self.link_b]

    def texts(self) -> np.ndarray:
        """The document of each link, by its place in the batch."""
        return np.repeat(np.arange(len(self.n_a)), self.n_a)[self.link_a]

    def groups(self, spelling: Spelling) -> list[bytes]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2``.  ``spelling`` is that of ``group_spelling``."""
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.cut_a] = last_b[self.cut_b] = 1
        # A group's second ids follow its first ones, so each side's ids move up by those of the other.
        written = np.empty(len(self.a) + len(self.b), np.int64)
        written[np.arange(len(self.a)) + np.append(0, self.cut_b + 1)[np.cumsum(last_a) - last_a]] = 4 * self.a.astype(np.int64) + last_a
        written[np.arange(len(self.b)) + (self.cut_a + 1)[np.cumsum(last_b) - last_b]] = 4 * self.b.astype(np.int64) + 2 + last_b
        text = spelling.write(written)
        ends = np.append(0, np.cumsum(spelling.lengths[written]))[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        return [text[s:max(e - 1, s)] for s, e in zip(ends, ends[1:])]


@cache
def group_spelling(most: int) -> Spelling:
    """Every id with what follows it: in the middle and at the end of a group's first ids, then of its second."""
    return Spelling([b"%d" % i + mark for i in range(most) for mark in (b",", b"|", b",", b";")])


def encode_both(documents: DataFrame, data_a: bytes, data_b: bytes) -> DataFrame:
    """Ids of each document's text in both vocabularies, with a number for the row.

    Texts that are null or empty, or that either vocabulary changes, get no ids.  Rows with the same
    ``doc_id`` stay apart; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 20):
            sides = [list_array(np.frombuffer(b"".join(ids), np.int32), [len(i) // 4 for i in ids], pa.int32())
                     for ids in encode_in_both([t.as_py() or b"" for t in batch["text"]], data_a, data_b)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *sides], ["row", "doc_id", "a", "b"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, ENCODED)


def link_counts(encoded: DataFrame, data_a: bytes, data_b: bytes) -> DataFrame:
    """``(pair, links, best)``: how many links hold each pair of ids (the first shifted by 32 bits), and
    whether no other partner of its second id has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 21):
            pairs, links = np.unique(Aligned(batch, data_a, data_b).pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links, pa.int64())], ["pair", "links"])

    counts = encoded.mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    # The partners of one id are at most as many as the other vocabulary has tokens.
    partners = Window.partitionBy(F.expr("pair & 4294967295"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(partners))


def align(encoded: DataFrame, counts: DataFrame, data_a: bytes, data_b: bytes, looked_up: int = LOOKED_UP) -> DataFrame:
    """How the tokens of each row of ``encoded`` align; ``counts`` is the result of ``link_counts``.

    ``n_a`` and ``n_b`` are the tokens of each side and ``groups`` their ids between common ends, as text:
    ``a1,a2|b1;a3|b2`` for two groups, '' without tokens.  ``n_best`` counts the links of a best pair, and
    ``count_sum`` adds up, over the links, how many the corpus has of the same pair.  Both leave out the pairs
    in ``rest``, which are not looked up here; ``with_rest`` adds them.
    """
    total = counts.agg(F.sum("links")).first()[0] or 0
    known = counts.filter(F.col("links") * looked_up >= total).orderBy("pair").toPandas()
    shared = encoded.sparkSession.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["links"].to_numpy(np.int64),
                                                          known["best"].to_numpy(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        spelling = group_spelling(max(len(sizes(data_a)), len(sizes(data_b))))
        for batch in portions(batches, 1 << 21):
            aligned = Aligned(batch, data_a, data_b)
            own, text, n = aligned.pairs(), aligned.texts(), len(batch)
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            n_links = np.bincount(text, minlength=n)
            ends = np.append(0, np.cumsum(n_links))
            n_best, sums = (np.diff(np.append(0, np.cumsum(np.where(found, c[at], 0)))[ends]) if len(c) else np.zeros(n, np.int64)
                            for c in (best, links))
            order = np.lexsort((own[~found], text[~found]))
            rest, of = own[~found][order], text[~found][order]
            new = np.flatnonzero(np.diff(rest, prepend=-1) | np.diff(of, prepend=-1))
            entries = pa.StructArray.from_arrays([pa.array(rest[new]), pa.array(np.diff(np.append(new, len(rest))), pa.int64())], ["pair", "times"])
            offsets = np.append(0, np.cumsum(np.bincount(of[new], minlength=n))).astype(np.int32)
            groups = np.bincount(np.repeat(np.arange(n), aligned.n_a)[aligned.cut_a], minlength=n)
            numbers = [aligned.n_a, aligned.n_b, groups, n_links, n_best, sums]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *(pa.array(c, pa.int64()) for c in numbers),
                 pa.array(aligned.groups(spelling), pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets), entries)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"])

    return encoded.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                   "groups string, rest array<struct<pair: long, times: long>>")


def with_rest(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """A stored result of ``align`` with the pairs in ``rest`` added to ``n_best`` and ``count_sum``."""
    rest = (aligned.select("row", F.inline("rest")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("long") * F.col("times")).alias("_best"), F.sum(F.col("links") * F.col("times")).alias("_sum")))
    return aligned.join(rest, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}).drop("rest", "_best", "_sum")


def alignment_report(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary in the folder ``vocabularies`` (by default the one that
    TOKENIZER_DIR names) align over every document: tokens, groups and links, how well the links agree with
    the corpus, and a digest of the groups, '' for documents without tokens."""
    where = vocabularies or os.environ["TOKENIZER_DIR"]
    data = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(where, name), "rb") as f:
            data.append(f.read())
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    # A document's ids take several times the room of its text.
    with arrow_batch_rows(spark, 500):
        encoded = stored(encode_both(read_table(spark, folder, "documents"), *data), "encoded")
        counts = stored(link_counts(encoded, *data), "link_counts")
        aligned = stored(align(encoded, counts, *data).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return with_rest(aligned, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
